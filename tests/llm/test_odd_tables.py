"""Test every document operator against nulls, very long texts, duplicate rows and column name conflicts."""

import pytest

from review_ledger.llm.bpe import codec
from review_ledger.llm.bpe.vocabulary import Vocabulary
from review_ledger.llm.brown.model import score_texts, train_class_model
from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from review_ledger.llm.decontamination import find_contamination
from review_ledger.llm.jaccard_join import jaccard_join
from review_ledger.llm.jobs import BYTE_BPE, WORD_BPE
from review_ledger.llm.language_id import identify_language, learn_prototypes
from review_ledger.llm.line_dedup import dedup_lines
from review_ledger.llm.sharding import assign_shards
from review_ledger.llm.token_counts import count_tokens
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def round_trip(docs):
    vocabulary = Vocabulary.parse(read_tokenizer_definition(BYTE_BPE))
    encoded_df = codec.encode(docs, vocabulary, codec.build_lexicon(docs, vocabulary))
    return codec.decode(encoded_df, vocabulary)


def contamination(docs):
    return find_contamination(
        docs, make_df(docs.sparkSession, BENCHMARK_SCHEMA, [(1, "a"), (None, None)])
    )


COLUMN_ADDING_OPERATORS = {
    "language": lambda docs: identify_language(docs, learn_prototypes(docs)),
    "contamination": contamination,
    "lines": dedup_lines,
    "routed_lines": lambda docs: dedup_lines(docs, resident_bytes=-1),
    "shards": lambda docs: assign_shards(docs, [1, 2], tie_columns=["text"]),
    "counts": lambda docs: count_tokens(docs, read_tokenizer_definition(WORD_BPE)),
    "round_trip": round_trip,
    "scores": lambda docs: score_texts(
        docs, train_class_model(docs), keep=docs.columns
    ),
}


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_operator_preserves_rows_and_overwrites_output_columns_on_rerun(spark, name):
    operator = COLUMN_ADDING_OPERATORS[name]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    )
    result_df = operator(docs)
    rows = collect_sorted_rows(result_df)
    num_input_cols = len(docs.columns)
    assert result_df.columns[:num_input_cols] == docs.columns
    assert [row[:num_input_cols] for row in rows] == collect_sorted_rows(docs)
    assert not any(None in row[num_input_cols:] for row in rows)
    assert operator(result_df).columns == result_df.columns


@pytest.mark.parametrize("operator", [*COLUMN_ADDING_OPERATORS.values(), jaccard_join])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_sorted_rows(operator(make_df(spark, DOCUMENTS_SCHEMA, []))) == []


def test_jaccard_join_returns_one_row_per_id(spark):
    clusters_df = jaccard_join(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
        )
    )
    assert collect_sorted_rows(clusters_df) == [
        (None, None, 0, True, 2),
        (1, 1, 1, True, 2),
        (2, 1, 1, False, 1),
        *((doc_id, doc_id, 0, True, 1) for doc_id in range(3, 8)),
        (8, 8, 0, True, 2),
    ]
