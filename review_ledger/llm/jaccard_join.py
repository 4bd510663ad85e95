"""Near-duplicate text detection: a Jaccard self-join on word n-grams using MinHash LSH."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, row_number

from review_ledger.llm.common import arrays
from review_ledger.llm.common.id_filter import IdFilter
from review_ledger.llm.common.links import (
    BLOCK_ROWS,
    Similarity,
    content_digest,
    link_similar,
)
from review_ledger.llm.common.tasks import map_slices, unique_column_name
from review_ledger.llm.common.words import Words
from review_ledger.sources.files import materialize


@dataclass(frozen=True)
class Banding:
    """MinHash LSH banding configuration.

    Two texts are a candidate pair if all `rows` MinHash values match in any of the `bands`.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that can reach `recall`, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs with an n-gram Jaccard similarity of at least `threshold`.

    Returns one row per integer id, with these columns:

    - `class_id`: the smallest id in the connected component.
    - `n_links`: the number of other documents directly linked, including exact duplicates.
    - `kept`: true for that smallest id.
    - `n_rows`: the number of input rows with this id.

    A pair exactly at the threshold is found with probability `recall`; more similar pairs have
    higher recall. Every link is verified against the full sets of 64-bit n-gram hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `ngram` words is
    treated as a single n-gram. Null texts, blank texts and null ids are never linked, and a null id
    has a null `class_id`. Rows sharing an id count as one document; if their texts differ, one is
    chosen by hash. Other columns are ignored, and empty input produces empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    similarity = Similarity(
        partial(_band_keys, ngram=ngram, banding=banding),
        partial(_similar_texts, ngram=ngram, threshold=threshold),
        partial(_find_unmatchable_texts, ngram=ngram, threshold=threshold),
    )
    items_df = docs.select(
        col(id_column).cast("bigint").alias("id"), col(text_column).alias("content")
    )
    return link_similar(items_df, similarity, block_rows).select(
        col("id").alias(id_column),
        col("component").alias("class_id"),
        "n_links",
        col("id").eqNullSafe(col("component")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per `jaccard_join` cluster.

    Rows with a null id are always kept. Only candidates for removal are shuffled; all other rows
    pass straight through.
    """
    clusters_df = jaccard_join(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicates_df = clusters_df.filter(
        isnotnull(id_column) & (~col("kept") | (col("n_rows") > 1))
    )
    duplicates_df = materialize(
        duplicates_df.select(col(id_column).alias("id"), "kept"), "duplicates"
    )
    dropped_ids_df = duplicates_df.filter(~col("kept")).select(
        col("id").alias(id_column)
    )

    flag_column = unique_column_name(docs, "in_doubt")
    rank_column = unique_column_name(docs, "place")
    flagged_df = IdFilter(duplicates_df).mark(docs, col(id_column), flag_column)
    is_candidate = col(flag_column) & isnotnull(id_column)
    dedup_window = Window.partitionBy(id_column).orderBy(
        content_digest(col(text_column))
    )
    deduplicated_df = (
        flagged_df.filter(is_candidate)
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
        .join(dropped_ids_df, id_column, "anti")
    )
    return (
        flagged_df.filter(~is_candidate)
        .unionByName(deduplicated_df.drop(rank_column))
        .drop(flag_column)
    )


def _ngram_hashes(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hashes and each text's offset into it."""
    words = Words.of(texts)
    # Zero-pad each text so that a short text's n-gram does not include words from the next text.
    padded_offsets = words.offsets + np.arange(len(words.offsets)) * ngram
    padded_hashes = np.zeros(padded_offsets[-1] + ngram, np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = (
        words.hashes()
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(ngram):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    ngram_counts = np.maximum(words.counts - ngram + 1, words.counts > 0)
    return arrays.mix64(
        rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], ngram_counts)]
    ), arrays.lengths_to_offsets(ngram_counts)


def _band_keys(texts: pa.Array, ngram: int, banding: Banding) -> pa.ListArray:
    hashes, offsets = _ngram_hashes(texts, ngram)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    # The hashes are already well mixed, so multiplying by an odd number suffices as a permutation.
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
    hashes32 = hashes.astype(np.uint32) | 1
    signatures = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )

    keys = arrays.mix64(seeds[: banding.bands, None])
    for row in signatures.reshape(banding.rows, banding.bands, len(starts)):
        keys = arrays.mix64(keys + row)
    key_offsets = arrays.lengths_to_offsets(has_words * banding.bands)
    return arrays.to_list_array(keys.T.ravel().view(np.int64), key_offsets)


def _similar_texts(texts: pa.Array, ngram: int, threshold: float) -> np.ndarray:
    hashes, offsets = _ngram_hashes(texts, ngram)
    intersections = arrays.intersection_sizes(
        hashes, arrays.offsets_to_segment_ids(offsets), len(texts)
    )
    set_sizes = intersections.diagonal()
    return intersections / (set_sizes[:, None] + set_sizes - intersections) >= threshold


def _find_unmatchable_texts(
    texts: DataFrame, ngram: int, threshold: float
) -> DataFrame:
    """Return the ids of texts with too many unshared n-grams to reach `threshold` with any other.

    These texts cause bucket skew when many otherwise different texts quote the same passage.
    """

    def explode_distinct_ngrams(slices: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for contents, ids in slices:
            hashes, offsets = _ngram_hashes(contents, ngram)
            ngram_sets = [
                np.unique(text_hashes)
                for text_hashes in np.split(hashes, offsets[1:-1])
            ]
            set_sizes = [len(ngram_set) for ngram_set in ngram_sets]
            yield np.hstack(ngram_sets).view(np.int64), np.repeat(
                ids, set_sizes
            ), np.repeat(set_sizes, set_sizes)

    schema = "ngram bigint, id bigint, size bigint"
    return (
        map_slices(texts.select("content", "id"), explode_distinct_ngrams, schema)
        .groupBy("ngram")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
        .groupBy("id", "size")
        .count()
        .filter((col("size") - col("count")) / col("size") < threshold)
        .select("id")
    )
