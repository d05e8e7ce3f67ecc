import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tallyroll.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    get_max_partition_fraction,
    make_edge_case_rows,
    spark_xxhash64,
)


def assert_valid_shard_layout(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 101, 10_007])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.backward(F.col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_shards_and_slots_match_reference_feistel_network(spark):
    num_rows, height, width = 1001, 32, 32

    def permute(index: int) -> int:
        for round_index in range(8):
            left, right = divmod(index, width)
            index = (
                right * height
                + (
                    left
                    + spark_xxhash64(
                        np.int32(5), np.int32(round_index), np.int64(right)
                    )
                )
                % height
            )
        return index if index < num_rows else permute(index)

    sharded_df = assign_shards(
        create_corpus_df(spark, [(i * 3, "text") for i in range(num_rows)]), 16, seed=5
    )
    expected = [(i * 3, *divmod(permute(i), 16)) for i in range(num_rows)]
    assert to_multiset(sharded_df.select("doc_id", "slot", "shard")) == to_multiset(
        expected
    )


def test_write_shards_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents, tmp_path
):
    write_shards(odd_documents, f"{tmp_path}/odd", 4)
    written_df = spark.read.parquet(f"{tmp_path}/odd")
    assert to_multiset(written_df.select("doc_id", "text", "source")) == to_multiset(
        make_edge_case_rows()
    )
    assert_valid_shard_layout(written_df.collect(), 4)
    write_shards(no_documents, f"{tmp_path}/none", 4)
    assert not list(tmp_path.glob("none/shard=*"))


def test_permutation_handles_a_quadrillion_rows(spark):
    size = 10**15 + 7
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 500, size).withColumn(
        "to", permutation.forward(F.col("id"))
    )
    assert (
        permuted_df.filter(
            (permutation.backward(F.col("to")) == F.col("id")) & (F.col("to") < size)
        ).count()
        == 500
    )


def test_shuffle_is_deterministic_invertible_and_uncorrelated_with_doc_id(spark):
    documents_df = create_corpus_df(spark, [(i * 3, "text") for i in range(2001)])
    sharded_df = assign_shards(documents_df, 16, seed=5)
    assert_valid_shard_layout(sharded_df.collect(), 16)
    assert to_multiset(
        assign_shards(documents_df.repartition(7), 16, seed=5)
    ) == to_multiset(sharded_df)
    assert to_multiset(assign_shards(documents_df, 16, seed=6)) != to_multiset(
        sharded_df
    )
    row_number = row_number_at(F.col("shard"), F.col("slot"), 2001, 16, seed=5)
    assert sharded_df.filter(row_number * 3 == F.col("doc_id")).count() == 2001
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1


def test_written_shards_are_in_slot_order(spark, out_dir):
    write_shards(create_corpus_df(spark, [(i, "text") for i in range(100)]), out_dir, 3)
    for shard, num_rows in enumerate((34, 33, 33)):
        files = sorted(Path(out_dir, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(num_rows))


def test_assign_shards_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = assign_shards(odd_documents, 4).orderBy("row_number").collect()
    assert_valid_shard_layout(rows, 4)
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in make_edge_case_rows()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
    assert all(row.place == "place" for row in rows)
    assert assign_shards(no_documents, 4).count() == 0


def test_duplicate_rows_do_not_skew_partitions(one_row_mostly):
    sharded_df = assign_shards(one_row_mostly, 16)
    assert get_max_partition_fraction(sharded_df) < 0.5
    assert_valid_shard_layout(sharded_df.collect(), 16)
    assert to_multiset(assign_shards(one_row_mostly.repartition(7), 16)) == to_multiset(
        sharded_df
    )
