import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroll.llm import bwt, passages, substring_dedup
from tallyroll.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    create_corpus_df,
    get_max_partition_fraction,
    make_edge_case_rows,
    generate_text,
)

BYTE_STRINGS = st.lists(
    st.text("ab\x00é", max_size=25).map(str.encode), min_size=1, max_size=8
)


def reference_substring_dedup(rows, min_length: int) -> dict:
    """Compute the removed spans and remaining bytes for each (doc_id, text) by brute force."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {tuple(row[:2]) for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - min_length + 1):
            if content[offset : offset + min_length] in seen:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
            seen.add(content[offset : offset + min_length])
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


def check(documents_df, rows, min_length: int, **options) -> None:
    expected = reference_substring_dedup(rows, min_length)
    actual = remove_duplicate_substrings(documents_df, min_length, **options).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.removed, row.kept) == expected[row.doc_id, row.text]


def encode_symbols(strings) -> np.ndarray:
    return np.array(
        [
            symbol
            for string in strings
            for symbol in (*(byte + 1 for byte in string), bwt.END)
        ],
        np.uint16,
    )


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4))
def test_merged_bwt_matches_naive_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    transforms = [bwt.compute_bwt(encode_symbols(shard)).symbols for shard in shards]
    merged = bwt.merge(transforms, depth=60)
    assert np.concatenate(transforms)[merged.interleave].tolist() == [
        strings[i][offset - 1] + 1 if offset else bwt.END for _, i, offset in suffixes
    ]
    texts = [text for text, *_ in suffixes]
    assert merged.common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *texts], texts, strict=False)
    ]


@settings(deadline=None)
@given(BYTE_STRINGS, st.integers(1, 9), st.integers(1, 60))
def test_find_repeated_substrings_matches_brute_force(
    strings, length, symbols_per_shard
):
    windows = [
        (i, offset, string[offset : offset + length])
        for i, string in enumerate(strings)
        for offset in range(len(string) - length + 1)
    ]
    substrings = [substring for *_, substring in windows]
    expected = [
        window[:2]
        for i, window in enumerate(windows)
        if substrings.index(window[2]) < i
    ]
    assert (
        list(
            zip(
                *bwt.find_repeated_substrings(
                    pa.array(strings), length, symbols_per_shard
                ),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "length, crowded_passages", [(100, 10_000), (100, 20), (12, 10_000), (1, 10_000)]
)
def test_dedup_matches_brute_force(spark, length, crowded_passages):
    rng = random.Random(0)
    source_text = generate_text(0, 600)

    def generate_fragment() -> str:
        offset = rng.randrange(len(source_text))
        return rng.choice(
            [
                source_text[offset : offset + rng.randrange(300)],
                source_text[:70],
                generate_text(offset, 9),
                "ab" * (offset % 90),
            ]
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(8))))
        for doc_id in rng.sample(range(999), 400)
    ]
    check(
        create_corpus_df(spark, rows), rows, length, crowded_passages=crowded_passages
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=300))
    rows = [
        (1, text[:150]),
        (2, text[150:]),
        (3, f"<{text[:99]}>"),
        (4, f"[{text[:100]}]"),
        (5, text[100:200]),
    ]
    removed = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(
            create_corpus_df(spark, rows).coalesce(1)
        ).collect()
    }
    assert removed == {1: [], 2: [], 3: [], 4: [(1, 101)], 5: []}


def test_explode_windows_spreads_boilerplate_across_keys():
    texts = [
        f"{generate_text(i, 30)} {generate_text(-1, 11)} {generate_text(5000 + i, 30)}".encode()
        for i in range(2, 1000)
    ]
    batch = pa.record_batch(
        {
            "doc": np.arange(len(texts)),
            "variant": np.zeros(len(texts), int),
            "text": texts,
        }
    )

    def max_passages_per_key(tables) -> int:
        return max(
            Counter(
                passages.deduplicate_passages(pa.concat_tables(tables))[0][
                    "key"
                ].to_pylist()
            ).values()
        )

    unsplit_passages = pa.concat_tables(passages.cut(batch, 100))
    assert max_passages_per_key([unsplit_passages]) > 500
    assert max_passages_per_key(passages.explode_windows(unsplit_passages, 100)) == 1


def test_hot_key_detection_counts_only_distinct_passages(spark):
    def count_hot_keys(texts) -> int:
        rows = [(i, 0, text.encode()) for i, text in enumerate(texts)]
        df = spark.createDataFrame(
            rows, "doc long, variant long, text binary"
        ).repartition(30)
        return len(substring_dedup._find_hot_keys(df, 100, crowded_passages=20)[0])

    assert count_hot_keys([generate_text(0, 100)] * 200) == 0
    assert (
        count_hot_keys(
            f"{generate_text(i, 30)} {generate_text(0, 11)} {generate_text(500 + i, 30)}"
            for i in range(1, 200)
        )
        > 0
    )


def generate_log_files(num_files: int, total_lines: int) -> list[tuple[int, str]]:
    """Generate synthetic logs whose lines share a middle substring, with a few duplicate lines."""
    rng = random.Random(0)
    shared_text = (
        "GET /api/v2/items?page=1 HTTP/1.1 200 Mozilla/5.0 (X11; Linux x86_64)"
    )
    lines = [
        f"{rng.getrandbits(96):x} {shared_text} {rng.getrandbits(96):x}\n"
        for _ in range(total_lines)
    ]
    lines[::50] = rng.sample(lines, len(lines[::50]))
    return [(i, "".join(lines[i::num_files])) for i in range(num_files)]


@pytest.mark.parametrize("count", [2, 20_000])
def test_detects_hot_keys_regardless_of_document_count(spark, count):
    rows = [
        (doc_id, 0, text.encode())
        for doc_id, text in generate_log_files(count, 100_000)
    ]
    df = spark.createDataFrame(rows, "doc long, variant long, text binary")
    hot_keys, num_windows = substring_dedup._find_hot_keys(
        df, 100, substring_dedup.CROWDED_PASSAGES
    )
    assert len(hot_keys) and num_windows > 100_000


def test_merge_size_is_bounded_when_sampling_misses_a_hot_key(monkeypatch):
    merge_sizes, original_merge = [], bwt.merge
    monkeypatch.setattr(
        bwt,
        "merge",
        lambda transforms, depth: merge_sizes.append(sum(map(len, transforms)))
        or original_merge(transforms, depth),
    )
    for name, size in {
        "_SYMBOLS_PER_MERGE": 5000,
        "_SYMBOLS_PER_KEY": 20_000,
        "_HELD_BYTES": 2**21,
    }.items():
        monkeypatch.setattr(substring_dedup, name, size)
    rows = generate_log_files(3, 3000)
    batch = pa.record_batch(
        {
            "doc": [0, 1, 2],
            "variant": [0] * 3,
            "text": [text.encode() for _, text in rows],
        }
    )
    spans = substring_dedup._merge_and_search(
        pa.concat_tables(passages.cut(batch, 100)), 100
    )
    actual = passages.merge_spans(pa.concat_tables(spans)).to_pylist()
    expected = [
        (doc_id, *span)
        for (doc_id, _), (removed, _) in reference_substring_dedup(rows, 100).items()
        for span in removed
    ]
    assert [
        (span["doc"], span["start"], span["start"] + span["size"]) for span in actual
    ] == expected
    assert 0 < max(merge_sizes) <= 25_000


def test_dedup_of_long_logs_matches_brute_force(spark):
    rows = generate_log_files(3, 3000)
    check(create_corpus_df(spark, rows), rows, 100, crowded_passages=500)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    check(odd_documents, make_edge_case_rows(), 100)
    check(no_documents, [], 100)


def test_duplicate_rows_do_not_skew_partitions(one_row_mostly, no_broadcast):
    deduplicated_df = remove_duplicate_substrings(one_row_mostly, min_length=5)
    assert get_max_partition_fraction(deduplicated_df) < 0.5
    expected = reference_substring_dedup(one_row_mostly.collect(), 5)
    actual = deduplicated_df.collect()
    assert len(actual) == 3000 and all(
        row.kept == expected[row.doc_id, row.text][1] for row in actual
    )
