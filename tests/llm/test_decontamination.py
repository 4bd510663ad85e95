import numpy as np
import pytest

from review_ledger.llm import jobs
from review_ledger.llm.aho_corasick import Automaton
from review_ledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    assert_matches_sql,
    awkward,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize(("patterns", "longest"), [(0, 1), (3, 1), (60, 6), (9, 150)])
def test_automaton_matches_brute_force_search(patterns, longest):
    rng = np.random.default_rng(patterns)
    symbols = rng.integers(1, 4, 400)
    starts = rng.integers(0, 250, patterns)
    lengths = rng.integers(1, longest + 1, patterns)
    sequence = np.r_[rng.integers(0, 4, 500), symbols].tolist()
    automaton, states = Automaton.build(symbols, starts, lengths)
    matches = [
        pair
        for arrays in automaton.matches(np.array(sequence))
        for pair in zip(*arrays)
    ]
    assert sorted(matches) == sorted(
        {
            (offset + length - 1, state)
            for start, length, state in zip(starts, lengths, states)
            for offset in range(len(sequence))
            if sequence[offset : offset + length]
            == symbols[start : start + length].tolist()
        }
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.decontamination(spark, sample_dir)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, jobs.DECONTAMINATION_SQL, sample_dir)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    long_item = generate_text(14, 1)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (None, "it s"),
        (3, None),
        (4, "..."),
        (5, "7"),
    ]
    items += [(20 + seed, awkward(60, seed)[20:90]) for seed in range(8)]
    texts = [
        None,
        "",
        long_item.upper(),
        long_item[7:69],
        long_item[7:76],
        f"{generate_text(9000, 2)} {long_item}\n{long_item}",
    ]
    texts += [awkward(300, seed) for seed in range(30)]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)), items)
    assert_matches_sql(
        jobs.decontamination(spark, data_dir), jobs.DECONTAMINATION_SQL, data_dir
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_spans_index_original_text_with_single_or_multiple_passes(
    spark, automaton_bytes
):
    # Synthetic questions and answers.
    schema = "item_id string, question string, answer string"
    benchmark_df = make_df(
        spark, schema, [("q", "one two three four", "née five"), ("r", "four six")]
    )
    texts = ["\U0001f600 é: ONE, two -- three! Née five?", "two three four\nsix"]
    texts += ["one two", "three"]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        benchmark_df,
        window=3,
        item_text_columns=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    rows = collect_sorted_rows(result_df, "doc_id", "n_hit", "item_ids", "spans")
    matches = [
        (
            n_hit,
            item_ids,
            [texts[doc_id][span["start"] : span["end"]] for span in spans],
        )
        for doc_id, n_hit, item_ids, spans in rows
    ]
    assert matches == [
        (5, ["q"], ["ONE, two -- three! Née five"]),
        (4, ["q", "r"], ["two three four\nsix"]),
        (0, [], []),
        (0, [], []),
    ]


def test_contamination_requires_whole_word_match(spark):
    docs = documents(spark, ["a cat", "a category", "a bobcat", None])
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "Cat")]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(docs)[1:]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["two words"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "item_ids", "spans") == [
        (2, 0, [], [])
    ]
