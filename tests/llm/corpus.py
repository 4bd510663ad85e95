"""Small test corpora. All texts here are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Text fragments that tokenizers, normalizers and pre-tokenizers tend to handle inconsistently.
EDGE_CASE_FRAGMENTS = [
    *("a", "Word", "THE", "it", "s", "ll", "re", "d", "7", "2024", "٣", "½"),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "​"),
    *("'", "'s", "'ll", "'RE", "!", "...", "_", "\\", "\0", "<|", "|>"),
    *("é", "é", "̣̇", "İ", "ΟΔΟΣ", "ß", "ゾ", "한", "하", "\U0001f600"),
    *("\U00031350", "\U0010ffff", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
edge_case_text = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40
).map("".join)


def awkward(num_fragments, seed):
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def generate_text(num_words, seed):
    """Generate random words that are very unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(num_words)
    )


def make_edge_case_documents():
    """Return documents with null, empty and very long texts, a huge word, and duplicate rows and IDs."""
    return [
        (1, generate_text(40, 1), "aa", "s", 0),
        (1, generate_text(40, 1), "aa", "s", 0),
        (2, generate_text(40, 1), None, None, None),
        (3, None, "aa", "s", 0),
        (4, "", "aa", "s", 0),
        (5, " \n\t", "aa", "s", 0),
        (6, generate_text(120_000, 6), "aa", "s", 0),
        (7, "ab" * 40_000, "bb", "s", 0),
        (8, awkward(300, 8), "bb", "s", 0),
        (8, generate_text(30, 8), "aa", "s", 0),
        (None, generate_text(20, 9), "aa", "s", 0),
        (None, None, None, None, None),
    ]


def documents(spark, texts):
    """Create a multi-partition documents DataFrame from `texts`, with IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names might collide with the operators' temporary columns."""
    names = (
        "id row key keys size count digest content result findings known place order cell before "
        "new_shard holder dropped wanted in_doubt kept doc word n rare part message conversation"
    )
    return df.withColumns({name: lit("mine") for name in [*names.split(), "a.b"]})


def write_corpus(folder, docs, benchmark_items=()):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark_items),
        folder / "benchmark.parquet",
    )
    return str(folder)


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql)).sort_by("doc_id")
    actual = result_df.toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def load_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_reference_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


def brute_force_components(ids, has_edge):
    """Return `(id, smallest ID in its connected component, degree)` by testing every pair."""
    neighbors = {a: [b for b in ids if a != b and has_edge(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [(a, component_ids[a], len(neighbors[a])) for a in sorted(ids)]
