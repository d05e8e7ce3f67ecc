"""Test the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyroll.llm.batches import lengths_to_offsets
from tallyroll.llm.double_array import ABSENT, ROOT_STATE, DoubleArray
from tallyroll.llm.prefix_trie import ROOT, build_trie, with_turn_texts
from tests.llm.corpora import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_node_report(conversations: dict) -> Counter:
    """Compute the expected ``jobs.node_report`` output from each conversation's list of (role, text) turns."""
    prefix_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        terminal_ids[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            prefix_ids[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_chars = Counter(), Counter()
    for node in sorted(prefix_ids, key=len, reverse=True):
        leaf_counts[node] += not children[node]
        if node:
            saved_chars[node] += (len(prefix_ids[node]) - 1) * len(node[-1][1])
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_chars[node[:-1]] += saved_chars[node]

    def sort_non_null(ids: list) -> list[int]:
        return sorted(conv_id for conv_id in ids if conv_id is not None)

    min_ids = {
        node: min(sort_non_null(ids), default=None) for node, ids in prefix_ids.items()
    }
    return to_multiset(
        (
            *(min_ids[node], len(node), min_ids[node[:-1]] if node else None),
            *(
                len(prefix_ids[node]),
                len(children[node]),
                leaf_counts[node],
                saved_chars[node],
            ),
            hashlib.sha256(
                ",".join(map(str, sort_non_null(terminal_ids[node]))).encode()
            ).hexdigest(),
        )
        for node in prefix_ids
    )


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, 3 * i - 5, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def generate_branching_conversations(seed: int, count: int) -> dict:
    """Generate conversations that extend, truncate or duplicate earlier ones. Some have no turns."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        new_turns = [
            (rng.choice("ab"), "é" * rng.randint(0, 3))
            for _ in range(rng.choice([0, 0, 1, 2, 6]))
        ]
        conversations.append(
            rng.choice(conversations)[: rng.randint(0, 20)] + new_turns
        )
    return dict(
        zip(
            rng.sample(range(-count, 10 * count), len(conversations)),
            conversations,
            strict=True,
        )
    )


def to_codes_and_offsets(sequences) -> tuple[np.ndarray, np.ndarray]:
    codes = np.array([code for sequence in sequences for code in sequence], np.int64)
    return codes, lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))


SEQUENCES = st.lists(
    st.lists(st.integers(0, 3) | st.integers(0, 300), max_size=6), max_size=60
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_double_array_has_exactly_one_state_per_inserted_prefix(inserted, queries):
    trie = DoubleArray(*to_codes_and_offsets(inserted))
    states = {(): ROOT_STATE}
    prefixes = [
        tuple(sequence[: depth + 1])
        for sequence in inserted
        for depth in range(len(sequence))
    ]
    for prefix, state in zip(
        prefixes, trie.walk(*to_codes_and_offsets(inserted)).tolist(), strict=True
    ):
        assert (
            states.setdefault(prefix, state)
            == state
            == trie.base[states[prefix[:-1]]] + prefix[-1]
        )
        assert trie.check[state] == states[prefix[:-1]]
    assert len(set(states.values())) == len(states)
    expected = [
        states.get(tuple(query[: depth + 1]), ABSENT)
        for query in queries
        for depth in range(len(query))
    ]
    assert trie.walk(*to_codes_and_offsets(queries)).tolist() == expected


def test_double_array_packs_dense_siblings_and_interleaves_sparse_ones():
    num_parents = 100
    alphabet_size = 5000
    offsets = np.arange(20_001) * 3
    dense_codes = np.stack(
        [*np.divmod(np.arange(20_000), 200), np.arange(20_000)], axis=1
    ).ravel()
    assert (
        DoubleArray(dense_codes, offsets).walk(dense_codes, offsets).max()
        == num_parents + 2 * 20_000
    )
    sparse_codes = (
        np.random.default_rng(0)
        .integers(0, [num_parents, alphabet_size, alphabet_size], (20_000, 3))
        .ravel()
    )
    assert (
        len(DoubleArray(sparse_codes, offsets).check) < num_parents * alphabet_size / 2
    )


def test_conversations_can_be_reconstructed_from_trie(spark):
    conversations = {
        conv_id: turns
        for conv_id, turns in generate_branching_conversations(9, 100).items()
        if turns
    }
    turns_df = create_turns_df(spark, conversations)
    trie = build_trie(turns_df, strand_turns=4, shard_turns=50)
    nodes = {row.node: row for row in with_turn_texts(trie.nodes, turns_df).collect()}

    def reconstruct_turns(key: bytes) -> list:
        return (
            []
            if key == ROOT
            else [
                *reconstruct_turns(nodes[key].parent),
                (nodes[key].role, nodes[key].text),
            ]
        )

    assert {
        conv_id: reconstruct_turns(row.node)
        for row in trie.ends.collect()
        for conv_id in row.conv_ids
    } == conversations


def test_duplicate_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["xyz", "zyx", "yzx"])
        for text in texts
    ]
    nodes_df = build_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert sorted(to_multiset(nodes_df.select("depth", "n_convs"))) == [
        (depth, 3) for depth in range(4)
    ]
