import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from review_ledger.llm import jobs
from review_ledger.llm.__main__ import main
from review_ledger.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import write_corpus
from tests.support import get_physical_plan, collect_sorted_rows, settings


def compute_shard_assignments(spark, *weight_lists):
    shard_columns = (
        rendezvous_shard(col("id"), w).alias(f"s{i}")
        for i, w in enumerate(weight_lists)
    )
    return collect_sorted_rows(spark.range(20_000).select(*shard_columns))


def assert_contiguous_slots(sharded_df):
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(
        shard for (shard,) in compute_shard_assignments(spark, [1, 0, 3, 6])
    )
    assert [shard_sizes[i] / 20_000 for i in range(4)] == pytest.approx(
        [0.1, 0, 0.3, 0.6], abs=0.012
    )


def test_resharding_only_moves_keys_to_added_or_from_removed_shard(spark):
    rows = compute_shard_assignments(spark, [1] * 16, [1] * 17, [0] + [1] * 15)
    target_shards = [
        after_add for original, after_add, _ in rows if after_add != original
    ]
    assert set(target_shards) == {16}
    assert len(target_shards) == pytest.approx(20_000 / 17, rel=0.1)
    assert all(
        (original == 0) == (after_remove != original)
        for original, _, after_remove in rows
    )


@pytest.mark.usefixtures("either_join")
def test_slots_are_contiguous_and_independent_of_partition_count(spark):
    # A third of the rows have a null key, and every row is duplicated.
    df = spark.range(3000).withColumn("doc_id", when(col("id") % 3 > 0, col("id")))
    df = df.union(df)
    sharded_df = assign_shards(df, [1, 2, 1], tie_columns=["id"])
    assert_contiguous_slots(sharded_df)
    expected = collect_sorted_rows(sharded_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        resharded_df = assign_shards(df.repartition(5), [1, 2, 1], tie_columns=["id"])
        assert collect_sorted_rows(resharded_df) == expected


def test_job_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    result_df = jobs.sharding(
        spark, write_corpus(tmp_path, [(1, "é"), (2, None), (3, "")])
    )
    assert "Python" not in get_physical_plan(result_df)
    assert_contiguous_slots(result_df)
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32", "law") == [
        (1, 3, zlib.crc32("é".encode()), "key"),
        (2, 1, 0, "key"),
        (3, 1, 0, "key"),
    ]


def test_cli_writes_result(spark, sample_dir, path):
    main(["sharding", "--source", sample_dir, "--result", path])
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(
        jobs.sharding(spark, sample_dir)
    )


def test_output_files_contain_sorted_contiguous_slot_ranges(spark, path):
    write_shards(
        assign_shards(spark.range(100), [1, 1], key_column="id"), path, rows_per_file=20
    )
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(path).glob("*/*/part-*")
    ]
    assert sum(map(len, file_slots)) == 100
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and slots[0] % 20 == 0
        for slots in file_slots
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)
