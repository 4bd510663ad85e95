from dataclasses import replace
from pathlib import Path

import pytest

from review_ledger.sources.store import TableStore, StoredTable
from tests.support import make_df, collect_sorted_rows

SCHEMA = "n int, part string"
PARTITIONED_TABLE = StoredTable("numbers", SCHEMA, partition_by="part")
UNPARTITIONED_TABLE = StoredTable("plain", SCHEMA)


@pytest.fixture
def store(spark, path):
    store = TableStore(spark, path)
    store.append(
        PARTITIONED_TABLE, make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
    )
    store.commit(position=1)
    return store


def test_new_store_has_empty_tables(spark, path):
    store = TableStore(spark, path)
    assert store.is_new
    assert store.read(PARTITIONED_TABLE).dtypes == [("n", "int"), ("part", "string")]
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == []


def test_writes_become_visible_atomically_on_commit(spark, store, path):
    store.append(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(4, "a")]))
    store.replace(UNPARTITIONED_TABLE, make_df(spark, SCHEMA, [(5, None)]))
    before = TableStore(spark, path)
    store.commit(note="x")
    after = TableStore(spark, path)
    assert (
        before.read(PARTITIONED_TABLE).count(),
        before.read(UNPARTITIONED_TABLE).count(),
    ) == (3, 0)
    assert collect_sorted_rows(after.read(PARTITIONED_TABLE, ["a"])) == [
        (1, "a"),
        (4, "a"),
    ]
    assert collect_sorted_rows(after.read(UNPARTITIONED_TABLE)) == [(5, None)]
    assert after.progress == {"position": 1, "note": "x"}


def test_replace_overwrites_or_clears_only_specified_partitions(spark, store):
    snapshot = store.read(PARTITIONED_TABLE)
    store.replace(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(9, "a")]), ["a", "b"])
    store.commit()
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [(3, "c"), (9, "a")]
    assert snapshot.count() == 3


def test_merge_rewrites_only_affected_partitions(spark, store):
    untouched_files = store.read(PARTITIONED_TABLE, ["b", "c"]).inputFiles()
    incoming = make_df(spark, SCHEMA, [(7, "a"), (8, "d")])
    assert sorted(
        store.merge(PARTITIONED_TABLE, incoming, lambda old, new: old.union(new))
    ) == ["a", "d"]
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE), "n") == [
        (1,),
        (2,),
        (3,),
        (7,),
        (8,),
    ]
    assert set(untouched_files) < set(store.read(PARTITIONED_TABLE).inputFiles())


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    untouched_files = store.read(PARTITIONED_TABLE, ["b"]).inputFiles()
    for number in (4, 5):
        store.append(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(number, "a")]))
    store.compact(PARTITIONED_TABLE, max_folders=2)
    compacted = store.read(PARTITIONED_TABLE, ["a"])
    assert collect_sorted_rows(compacted, "n") == [(1,), (4,), (5,)]
    assert len({Path(file).parent for file in compacted.inputFiles()}) == 1
    assert store.read(PARTITIONED_TABLE, ["b"]).inputFiles() == untouched_files


def test_compaction_deduplicates_small_appends_without_rewriting_large_folder(
    spark, store
):
    table = replace(UNPARTITIONED_TABLE, resolve=lambda df: df.distinct())
    store.append(
        table, spark.range(100_000).selectExpr("hash(id) AS n", "'large' AS part")
    )
    large_files = set(store.read(table).inputFiles())
    for _ in range(4):
        store.append(table, make_df(spark, SCHEMA, [(1, "small")]))
    store.compact(table, max_folders=4)
    assert large_files < set(store.read(table).inputFiles())
    assert store.read(table).count() == 100_001


def test_compacts_unpartitioned_table(spark, store):
    for number in range(3):
        store.append(UNPARTITIONED_TABLE, make_df(spark, SCHEMA, [(number, None)]))
    store.compact(UNPARTITIONED_TABLE, max_folders=2)
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE), "n") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        len(
            {Path(file).parent for file in store.read(UNPARTITIONED_TABLE).inputFiles()}
        )
        == 1
    )


def test_superseded_paths_exclude_live_and_uncommitted_data(spark, store, path):
    (first_write_dir,) = Path(path, "numbers").iterdir()
    manifests = [f"{path}/manifests/000000000{version}.json" for version in (1, 2)]
    store.replace(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(4, "a")]), ["a"])
    store.commit()
    assert TableStore(spark, path).superseded_paths() == manifests[:1]
    store.replace(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(5, "b")]), ["b", "c"])
    store.commit()
    store.append(PARTITIONED_TABLE, make_df(spark, SCHEMA, [(6, "uncommitted")]))
    assert TableStore(spark, path).superseded_paths() == [
        str(first_write_dir),
        *manifests,
    ]


def test_second_concurrent_commit_fails(spark, store, path):
    TableStore(spark, path).commit(position=2)
    with pytest.raises(FileExistsError):
        store.commit(position=3)
    assert TableStore(spark, path).progress == {"position": 2}
