"""Pipeline stages that turn raw documents into token ids for training.

Each stage consumes the output of the previous one. Input columns pass through unchanged, except
that line dedup updates the text and its length; the last stage adds the token ids. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from review_ledger.llm.bpe import codec
from review_ledger.llm.bpe.vocabulary import Vocabulary
from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from review_ledger.llm.decontamination import drop_contaminated
from review_ledger.llm.jaccard_join import drop_near_duplicates
from review_ledger.llm.jobs import BYTE_BPE, read_table
from review_ledger.llm.language_id import drop_unidentified, learn_prototypes
from review_ledger.llm.line_dedup import dedup_lines
from review_ledger.sources.files import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return drop_unidentified(docs, learn_prototypes(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines from all but their first document, and drop documents left blank.

    Documents with no removed lines pass through unchanged, even if their text is null or empty.
    """
    deduped_df = dedup_lines(docs.select(_doc_metadata_struct(), "doc_id", "text"))
    has_dropped_lines = col("n_dropped") > 0
    updated_doc = (
        col("doc")
        .withField("text", col("kept_text"))
        .withField("n_chars", length("kept_text").cast("bigint"))
    )
    filtered_df = deduped_df.filter(~has_dropped_lines | col("kept_text").rlike(r"\S"))
    doc = when(has_dropped_lines, updated_doc).otherwise(
        col("doc").withField("text", col("text"))
    )
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group.

    Rows with blank text or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and `round_trips` (whether the ids decode to the input text).

    Null text is treated as empty. Existing columns with those names are replaced.
    """
    vocabulary = Vocabulary.parse(read_tokenizer_definition(BYTE_BPE))
    lexicon = codec.build_lexicon(docs, vocabulary)
    nested_df = docs.select(_doc_metadata_struct(), "text")
    encoded_df = codec.encode(nested_df, vocabulary, lexicon, with_decoded=True)
    doc = (
        col("doc")
        .withField("text", col("text"))
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", col("n_tokens"))
        .withField("round_trips", col("decoded_text") == coalesce("text", lit("")))
    )
    return encoded_df.select(doc.alias("doc")).select("doc.*")


def _doc_metadata_struct() -> Column:
    """Pack all columns into a struct so that an operator's output columns cannot overwrite them.

    The text field is blanked to avoid duplicating it, as callers select the text separately.
    """
    return struct("*").withField("text", lit("")).alias("doc")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
