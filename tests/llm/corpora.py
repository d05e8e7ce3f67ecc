"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import xxhash
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ta re mi so lu ke na vi do pé ñu zo an er in ü".split()

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row size digest merit winner rank tie draw before expected holder repeat doc variant spans place "
    "_range _offset _salt block bucket buckets signature hex access kind owner group_size a.b"
).split()

# Batches of texts built from fragments that affect token boundaries.
_TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'sA7.!é漢😀",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spark_xxhash64(*values: bytes | np.integer) -> int:
    """Compute Spark's ``xxhash64`` over UTF-8 encoded strings and integers."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value if isinstance(value, bytes) else value.tobytes(), state
        )
    return state - (state >> 63 << 64)


def create_corpus_df(spark, rows) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``source``."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates and an ID with two texts."""
    return [
        (-3, generate_text(1, 60), "a"),
        (1, None, "a"),
        (2, "", "b"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, generate_text(2, 60_000), "b"),
        (5, "x" * 30_000, "a"),
        (6, generate_text(3, 40), "a"),
        (6, generate_text(3, 40), "a"),
        (7, generate_text(4, 50), None),
        (7, generate_text(5, 50), "b"),
        (None, generate_text(3, 40), "é"),
        (None, generate_text(6, 30), "Z"),
        (8, "😀 漢字  é \x00 it's\n\n  <|endoftext|> 12.5%", "Z"),
    ]


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return documents.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and types, and that conflicting columns keep their values."""
    assert result_df.dtypes == input_df.dtypes
    assert set(
        to_multiset(result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)))
    ) == {tuple(CONFLICTING_COLUMNS)}
