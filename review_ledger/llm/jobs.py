"""Jobs that run the operators on a directory of tables, with equivalent SQL where possible.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text), each
stored as `NAME.parquet`. Jobs return counts and digests so that runs can be compared; call the
operators directly to get the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from review_ledger.llm.bpe import codec
from review_ledger.llm.bpe.vocabulary import Vocabulary
from review_ledger.llm.brown.model import score_texts, train_class_model
from review_ledger.llm.chat import chatml
from review_ledger.llm.chat.formatting import format_conversations
from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from review_ledger.llm.decontamination import find_contamination
from review_ledger.llm.embedding_dedup import embedding_dedup
from review_ledger.llm.jaccard_join import jaccard_join
from review_ledger.llm.language_id import identify_language, learn_prototypes
from review_ledger.llm.line_dedup import dedup_lines
from review_ledger.llm.sharding import assign_shards, rendezvous_shard
from review_ledger.llm.token_counts import count_tokens
from review_ledger.sources.files import materialize

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    prototypes = learn_prototypes(docs.filter(~col("held_out")))
    return identify_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""regexp_extract_all(
    {_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
phrases AS (
    SELECT doc_id, size, place, array_to_string(words[:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("n_rows")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the kept text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


_STRIPPED_SQL = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM (SELECT *, {_LOWER_SQL.format(_STRIPPED_SQL)} AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to `shards + 1`."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    records_df = materialize(records_df, "records")
    return assign_shards(
        records_df, [1] * shards, tie_columns=["text_crc32", "size"]
    ).select(
        *records_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(col("doc_id"), [1] * (shards + 1)).alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length `limit`."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, read_tokenizer_definition(WORD_BPE, tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and whether deduplication keeps it."""
    return embedding_dedup(read_table(spark, data_dir, "embeddings"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed from its ChatML text."""
    return compute_chat_digests(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Compute the `chat_formatting` digests for any DataFrame of conversation turns."""
    return chatml.compute_audit_digests(format_conversations(turns_df, chatml.chatml()))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.parse(read_tokenizer_definition(BYTE_BPE, tokenizer_dir))
    lexicon = codec.build_lexicon(docs, vocabulary)
    return codec.encode(
        docs, vocabulary, lexicon, packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, training on 90% and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=10)
    )
    model = train_class_model(docs.filter(~col("held_out")))
    return score_texts(docs, model, keep=["doc_id", "held_out"]).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


JOBS = {
    job.__name__: job
    for job in (
        language_id,
        decontamination,
        ngram_jaccard_join,
        line_dedup,
        sharding,
        token_counts,
        embedding_near_dedup,
        chat_formatting,
        bpe_round_trip,
        lm_scoring,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
