import os
from unittest import mock

import numpy as np
import pytest

from review_ledger.llm import jobs, perfect_hash
from review_ledger.llm.line_dedup import dedup_lines
from review_ledger.llm.perfect_hash import JoinedHash, PerfectHash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_sql,
    awkward,
    documents,
    write_corpus,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = np.random.default_rng(1).integers(0, 2**64, (2, count), np.uint64)
    high[: count // 2] = 7
    hash_fn = PerfectHash.build(high, low)
    assert sorted(hash_fn.slots(high, low)) == list(range(count))
    assert (
        8 * (hash_fn.bits.words.nbytes + hash_fn.bits.set_before.nbytes)
        <= 5.2 * count + 200
    )


@pytest.mark.parametrize("count", [0, 10, 20_000])
def test_joined_hash_probes_once_per_level(count):
    high, low = np.random.default_rng(1).integers(0, 2**64, (2, count), np.uint64)
    shard_indices = [
        np.flatnonzero(high.view(np.int64) % 50 == shard_id) for shard_id in range(50)
    ]
    shards = [PerfectHash.build(high[idx], low[idx]) for idx in shard_indices]
    indices_by_slot = [
        idx[np.argsort(shard.slots(high[idx], low[idx]))]
        for shard, idx in zip(shards, shard_indices)
    ]
    with mock.patch.object(
        perfect_hash, "_positions", wraps=perfect_hash._positions
    ) as positions_spy:
        slots = JoinedHash.of(shards).slots(high, low)
    assert slots[np.concatenate(indices_by_slot)].tolist() == list(range(count))
    assert positions_spy.call_count == max(len(shard.level_sizes) for shard in shards)


def test_deduplicates_across_many_in_memory_shards(spark):
    docs = documents(
        spark, [f"shared line {n // 3}\nits own line {n}" for n in range(90)]
    )
    dropped_counts = collect_sorted_rows(
        dedup_lines(docs, lines_per_shard=7), "doc_id", "n_dropped"
    )
    assert dropped_counts == [(n, int(n % 3 > 0)) for n in range(90)]


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_sample_matches_reference_sql_without_join_or_shuffle(spark, sample_dir):
    result_df = jobs.line_dedup(spark, sample_dir)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, jobs.LINE_DEDUP_SQL, sample_dir)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    texts = [None, "", "\n", *(awkward(400, seed % 7)[seed:] for seed in range(30))]
    data_dir = write_corpus(tmp_path, list(enumerate(texts, -5)))
    assert_matches_sql(jobs.line_dedup(spark, data_dir), jobs.LINE_DEDUP_SQL, data_dir)


@pytest.mark.parametrize("resident_bytes", [1 << 20, 0])
def test_drops_expected_lines_with_in_memory_or_routed_index(spark, resident_bytes):
    short_line, doc3_line = "é" * 9, "only in three"
    rows = [
        (5, f"\tTEN LETTER \r\n{short_line}\n\nÉÉÉÉÉÉÉÉÉÉ"),
        (2, f"ten letter\nten letter\n{short_line}\néééééééééé"),
        *[(3, f"{doc3_line}\n{doc3_line}\nTen Letter")] * 2,
        (None, f"{doc3_line}\nten letter"),
        (7, "ten letter"),
        (8, None),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    deduped_df = dedup_lines(docs, lines_per_shard=1, resident_bytes=resident_bytes)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == [
        (None, 2, 1, doc3_line),
        (2, 4, 0, rows[1][1]),
        *[(3, 3, 1, f"{doc3_line}\n{doc3_line}")] * 2,
        (5, 4, 1, f"{short_line}\n\nÉÉÉÉÉÉÉÉÉÉ"),
        (7, 1, 1, ""),
        (8, 1, 0, ""),
    ]


def test_routing_to_many_shards_matches_in_memory_index(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    routed_df = dedup_lines(docs, lines_per_shard=500, resident_bytes=0)
    assert collect_sorted_rows(routed_df) == collect_sorted_rows(dedup_lines(docs))


@pytest.mark.parametrize("resident_bytes", [0, 1 << 20])
@pytest.mark.parametrize("spelled", ["file:{}".format, os.path.relpath])
def test_shards_load_from_file_uri_or_relative_path(
    spark, tmp_path, monkeypatch, spelled, resident_bytes
):
    shared_dir = spelled(tmp_path / "100% partagé")
    monkeypatch.setattr(
        "review_ledger.sources.files._shared_folder", lambda spark: shared_dir
    )
    docs = documents(spark, ["a line of both", "a line of both\nand one of its own"])
    deduped_rows = collect_sorted_rows(
        dedup_lines(docs, resident_bytes=resident_bytes), "kept_text"
    )
    assert deduped_rows == [("a line of both",), ("and one of its own",)]
