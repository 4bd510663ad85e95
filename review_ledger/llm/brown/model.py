"""Score texts with a class bigram model (Brown, Della Pietra, deSouza, Lai and Mercer, 1992).

    P(word | previous word) = P(its class | the previous class) * P(word | its class)

Classes are learned by exchange clustering, which reassigns every word in the corpus individually
using its exact bigram counts. It is initialized from a clustering of units: the frequent words,
plus all other words bucketed by suffix. Word counts and classes are stored in a table that grows
with the corpus, so a bounded head of frequent words is broadcast and the tail is joined. An
out-of-vocabulary (OOV) word is modelled as a mixture of the classes in its suffix bucket.

Words are split on ASCII whitespace, with A-Z lower-cased, and identified by 64-bit hashes. Each
text ends with an end-of-text token that is distinct from every word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from review_ledger.llm.brown.blocks import BlockStore
from review_ledger.llm.brown.exchange import BOUNDARY_UNIT, class_bigrams, cluster
from review_ledger.llm.brown.sweeps import aggregate_count_vector, run_exchange_sweeps
from review_ledger.llm.common import arrays
from review_ledger.llm.common.counts import combine_counts, compute_count_thresholds
from review_ledger.llm.common.tasks import map_slices, with_computed_columns
from review_ledger.llm.common.words import Words
from review_ledger.operators.joins import lookup_join
from review_ledger.sources.files import materialize


@dataclass(frozen=True)
class ClusterUnits:
    """Unit ids: 0 is the text boundary, then `endings` suffix buckets, then `frequent` words."""

    endings: int
    frequent: np.ndarray

    def __len__(self) -> int:
        return 1 + self.endings + len(self.frequent)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)

    def sequence(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Concatenate the unit ids of all texts, with a boundary at the start and after each text."""
        frequent_idx = self._index.get_indexer(hashes)
        units = 1 + np.where(
            frequent_idx < 0,
            _suffix_buckets(words, self.endings),
            self.endings + frequent_idx,
        )
        return np.insert(units, words.offsets, BOUNDARY_UNIT)

    def contexts(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the hash, suffix bucket, next word and previous word of each infrequent token.

        As neighbours, the boundary is encoded as 0 and frequent words are numbered from 1.
        """
        words = Words.of(texts)
        hashes = words.hashes().view(np.int64)
        units = self.sequence(words, hashes)
        keys = np.insert(hashes, words.offsets, BOUNDARY_UNIT)
        keys = np.where(units > self.endings, units - self.endings, keys).view(
            np.uint64
        )
        idx = np.flatnonzero((units != BOUNDARY_UNIT) & (units <= self.endings))
        return (
            keys[idx],
            (units[idx] - 1).astype(np.int32),
            keys[idx + 1],
            keys[idx - 1],
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class bigram model.

    `word_counts` is a materialized table of `word, n, class`; the end-of-text token is counted in
    `transitions` instead. `blends` holds the class distribution of each suffix bucket's words,
    `transitions` the class bigram counts, and `sizes` the number of distinct tokens per class.
    """

    word_counts: DataFrame
    blends: np.ndarray
    transitions: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())


def train_class_model(
    docs_df: DataFrame,
    *,
    classes: int = 48,
    frequent_words: int = 1536,
    endings: int = 511,
    max_sweeps: int = 10,
    block_tokens: int = 1 << 20,
    text_column: str = "text",
) -> ClassModel:
    """Train a model by counting all words and bigrams and clustering the full vocabulary.

    The top `frequent_words` are reassigned sequentially on the driver, which holds
    `(frequent_words + endings + 1) ** 2` counts. All other words are reassigned in Spark tasks, in
    blocks of about `block_tokens` occurrences. Nulls are treated as empty texts, duplicate rows are
    counted each time, and empty input gives a model with an empty vocabulary.
    """
    if classes < 2 or endings < 1:
        raise ValueError("a model needs at least two classes and one ending")
    spark = docs_df.sparkSession
    texts_df = docs_df.select(text_column)
    word_counts_df = materialize(_count_words(texts_df, endings), "word-counts")
    (min_count,) = compute_count_thresholds(word_counts_df, frequent_words)
    frequent_table = (
        word_counts_df.where(col("n") >= min_count).toArrow().sort_by("word")
    )

    units = ClusterUnits(endings, frequent_table["word"].to_numpy())
    bigrams = _count_bigrams(texts_df, units)
    initial_classes = cluster(bigrams, classes, max_sweeps)
    hub_units = np.r_[BOUNDARY_UNIT, 1 + endings : len(units)]
    suffix_units = slice(1, 1 + endings)
    infrequent_df = None
    hub_classes = initial_classes[hub_units]
    transitions = class_bigrams(bigrams, initial_classes, classes)
    if num_infrequent_tokens := int(bigrams[suffix_units].sum()):
        num_blocks = max(
            -(-num_infrequent_tokens // block_tokens),
            spark.sparkContext.defaultParallelism,
        )
        store, block_ids_df = BlockStore.build(
            texts_df, units.contexts, len(hub_units), num_blocks
        )
        infrequent_df, hub_classes, transitions = run_exchange_sweeps(
            store,
            block_ids_df,
            bigrams[np.ix_(hub_units, hub_units)],
            hub_classes,
            initial_classes[suffix_units],
            classes,
            max_sweeps,
        )

    words_df = spark.createDataFrame(
        frequent_table.append_column("class", pa.array(hub_classes[1:], "int32"))
    )
    words_df = materialize(
        words_df if infrequent_df is None else words_df.union(infrequent_df),
        "classed-words",
    )
    suffix_class_counts = np.zeros((endings, classes))
    for suffix, class_id, count in (
        words_df.groupBy("ending", "class").count().collect()
    ):
        suffix_class_counts[suffix, class_id] = count
    class_sizes = suffix_class_counts.sum(axis=0)
    # Empty suffix buckets fall back to the overall class distribution, or to a uniform
    # distribution over the word classes if the vocabulary is empty.
    suffix_class_counts[~suffix_class_counts.any(axis=1)] = (
        class_sizes if class_sizes.any() else np.arange(classes) != BOUNDARY_UNIT
    )
    class_sizes[BOUNDARY_UNIT] = bigrams[BOUNDARY_UNIT].any()
    mixtures = suffix_class_counts / suffix_class_counts.sum(axis=1, keepdims=True)
    return ClassModel(words_df.drop("ending"), mixtures, transitions, class_sizes)


def score_texts(
    docs_df: DataFrame,
    model: ClassModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    smoothing: float = 0.1,
    broadcast_words: int = 1 << 19,
    text_column: str = "text",
) -> DataFrame:
    """Score the full text of each row, returning the `keep` columns and the results.

    `score` is the log10 probability under the model, `perplexity` the inverse probability per
    token, and `base_score` the unigram log10 probability. `n_tokens` includes the end-of-text
    token, and `n_known` counts the tokens seen in training. `smoothing` is added to all counts, and
    each word class has an extra entry for OOV words, so every score is finite.

    Nulls are treated as empty texts, which contain only the end-of-text token. Rows are scored
    independently, even if their ids are duplicated. Other columns are dropped, and a result column
    replaces any `keep` column with the same name.
    """
    (min_count,) = compute_count_thresholds(model.word_counts, broadcast_words)
    head_table = model.word_counts.where(col("n") >= min_count).toArrow()
    scorer = _Scorer.of(model, head_table, smoothing)
    broadcast_scorer = docs_df.sparkSession.sparkContext.broadcast(scorer)

    quoted_names = (f"`{name.replace('`', '``')}`" for name in keep)
    input_df = docs_df.select(
        struct(*quoted_names).alias("kept"), col(text_column).alias("text")
    )
    schema = (
        "n_tokens bigint, n_known bigint, words double, classes double, rare array<bigint>, "
        "around binary"
    )
    scored_df = with_computed_columns(
        input_df, lambda texts: broadcast_scorer.value.score(texts), ["text"], schema
    )
    # Materialize the row ids before using them, so that a task retry cannot change them.
    scored_df = scored_df.drop("text").withColumn("row", monotonically_increasing_id())
    scored_df = materialize(scored_df, "head-scores")

    # Words outside the head were scored as OOV, with their transitions deferred until the join.
    rare_df = scored_df.select("row", posexplode("rare").alias("place", "word"))
    encoded_match = col("place").cast("bigint") * len(model.sizes) + col("class")
    gain = log10(1 + col("n") / smoothing)
    gains_df = (
        lookup_join(
            rare_df,
            model.word_counts.where(col("n") < min_count),
            ["word"],
            spread_by=["row"],
        )
        .groupBy("row")
        .agg(collect_list(encoded_match).alias("found"), F.sum(gain).alias("gain"))
    )
    scored_df = with_computed_columns(
        scored_df.join(gains_df, "row", "left"),
        lambda contexts, matches: broadcast_scorer.value.open_steps(contexts, matches),
        ["around", "found"],
        "steps double",
    )
    class_score = col("classes") + col("steps")
    word_score = col("words") + coalesce("gain", lit(0.0))
    smoothed_total = model.tokens + smoothing * (model.sizes.sum() + 1)
    result_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + coalesce(array_size("found"), lit(0)),
        "base_score": word_score - col("n_tokens") * float(np.log10(smoothed_total)),
        "score": word_score + class_score,
        "perplexity": F.pow(10, -(word_score + class_score) / col("n_tokens")),
    }
    passthrough_columns = {
        name: col("kept")[name] for name in keep if name not in result_columns
    }
    columns = (
        column.alias(name)
        for name, column in (passthrough_columns | result_columns).items()
    )
    return scored_df.select(*columns)


@dataclass(frozen=True)
class _Scorer:
    """Scores each token as the log10 of its smoothed count plus an entry of `steps`.

    `steps[previous, current]` is the log10 of the transition probability divided by the current
    class's total count. The class mixtures for OOV words are indexed after the classes, starting
    at `first_blend`.
    """

    first_blend: int
    classes: np.ndarray
    steps: np.ndarray
    head: np.ndarray
    log_counts: np.ndarray
    log_ends: float
    knows_end: bool

    @classmethod
    def of(cls, model: ClassModel, head_table: pa.Table, smoothing: float) -> "_Scorer":
        transitions = model.transitions + smoothing
        transitions /= transitions.sum(axis=1, keepdims=True)
        class_counts = model.transitions.sum(axis=0)
        totals = class_counts + smoothing * (model.sizes + 1)
        totals[BOUNDARY_UNIT] = class_counts[BOUNDARY_UNIT] + smoothing
        mixture_weights = np.concatenate([np.eye(len(totals)), model.blends])
        # Words outside the head get index -1, which selects a sentinel with class -1 and count 0.
        return cls(
            len(totals),
            np.append(head_table["class"].to_numpy(), np.int32(-1)),
            np.log10(mixture_weights @ (transitions / totals) @ mixture_weights.T),
            head_table["word"].to_numpy(),
            np.log10(np.append(head_table["n"].to_numpy(), 0) + smoothing),
            np.log10(totals[BOUNDARY_UNIT]),
            class_counts[BOUNDARY_UNIT] > 0,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.head)

    def score(self, texts: pa.Array) -> tuple:
        words = Words.of(texts)
        hashes = words.hashes().view(np.int64)
        head_idx = self._index.get_indexer(hashes)
        n_rare = arrays.segment_sums(head_idx < 0, words.offsets)
        classes = np.insert(self.classes[head_idx], words.offsets, BOUNDARY_UNIT)
        is_rare = classes < 0
        transition_scores = np.where(
            is_rare[:-1] | is_rare[1:], 0, self.steps[classes[:-1], classes[1:]]
        )
        rare_idx = np.flatnonzero(is_rare)
        mixture_ids = (
            self.first_blend
            + _suffix_buckets(words, len(self.steps) - self.first_blend)[head_idx < 0]
        )
        contexts = np.stack(
            [classes[rare_idx - 1], mixture_ids, classes[rare_idx + 1]],
            axis=1,
            dtype=np.int32,
        )
        return (
            words.counts + 1,
            words.counts - n_rare + self.knows_end,
            arrays.segment_sums(self.log_counts[head_idx], words.offsets)
            + self.log_ends,
            arrays.segment_sums(
                transition_scores, arrays.lengths_to_offsets(words.counts + 1)
            ),
            arrays.to_list_array(
                hashes[head_idx < 0], arrays.lengths_to_offsets(n_rare)
            ),
            arrays.from_bytes(
                contexts.ravel(),
                arrays.lengths_to_offsets(n_rare) * 3 * contexts.itemsize,
            ),
        )

    def open_steps(self, contexts: pa.Array, matches: pa.Array) -> tuple:
        """Sum each text's deferred transition scores into and out of words outside the head.

        `contexts` holds the previous class, mixture id and next class of each such word, with -1
        for a neighbour that is also outside the head. `matches` encodes the position and class of
        the words found by the join.
        """
        data, offsets = arrays.to_bytes(contexts)
        prev_class, word_class, next_class = data.copy().view(np.int32).reshape(-1, 3).T
        offsets = offsets // (3 * word_class.itemsize)
        positions, matched_classes = np.divmod(
            matches.flatten().to_numpy(), self.first_blend
        )
        text_starts = np.repeat(
            offsets[:-1], matches.value_lengths().fill_null(0).to_numpy()
        )
        word_class[text_starts + positions] = matched_classes
        incoming_scores = self.steps[
            np.where(prev_class < 0, np.roll(word_class, 1), prev_class), word_class
        ]
        return (
            arrays.segment_sums(
                incoming_scores
                + np.where(next_class < 0, 0, self.steps[word_class, next_class]),
                offsets,
            ),
        )


def _suffix_buckets(words: Words, endings: int) -> np.ndarray:
    """Hash the last two bytes of each word into one of `endings` buckets."""
    data = np.frombuffer(words.data, np.uint8)
    penultimate = data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (arrays.mix64(penultimate << 8 | data[words.ends - 1]) % endings).astype(
        np.int32
    )


def _count_words(texts_df: DataFrame, endings: int) -> DataFrame:
    def count_batches(batches: Iterator[list[pa.Array]]) -> Iterator[pa.Table]:
        for (texts,) in batches:
            words = Words.of(texts)
            word_ids, unique_hashes = pd.factorize(words.hashes().view(np.int64))
            suffixes = np.zeros(len(unique_hashes), np.int32)
            suffixes[word_ids] = _suffix_buckets(words, endings)
            yield pa.table(
                {"word": unique_hashes, "ending": suffixes, "n": np.bincount(word_ids)}
            )

    schema = "word bigint, ending int, n bigint"
    counts_df = map_slices(
        texts_df, lambda batches: combine_counts(count_batches(batches)), schema
    )
    return counts_df.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


def _count_bigrams(texts_df: DataFrame, units: ClusterUnits) -> np.ndarray:
    num_units = len(units)

    def accumulate(counts: np.ndarray, texts: pa.Array) -> None:
        words = Words.of(texts)
        sequence = units.sequence(words, words.hashes().view(np.int64))
        np.add.at(counts, sequence[:-1] * num_units + sequence[1:], 1)

    return aggregate_count_vector(texts_df, accumulate, num_units * num_units).reshape(
        num_units, num_units
    )
