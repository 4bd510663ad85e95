"""Language identification using hyperdimensional trigram profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position. A text profile or language prototype is the sum
of its trigram vectors (Joshi, Halseth and Kanerva, 2016). Trigrams are weighted by the square root
of their count so that a few frequent ones do not dominate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from review_ledger.llm.common.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from review_ledger.llm.common.counts import combine_counts
from review_ledger.llm.common.id_filter import IdFilter
from review_ledger.llm.common.tasks import (
    map_slices,
    unique_column_name,
    with_computed_columns,
)
from review_ledger.sources.files import scratch_table

UNDETERMINED = "und"

# A trigram and its text index fit in one 64-bit key, since all letter code points are below 2**18.
_LETTER_BITS = 18
_TEXT_BITS = 6
_TEXTS_PER_BLOCK = 1 << _TEXT_BITS

_TRIGRAMS_PER_TABLE = 8192

# Vectors are summed in 4-bit counters (16 per word), so adding at most 15 avoids overflow.
_VECTORS_PER_PARTIAL_SUM = 15
_NIBBLE_LOW_BIT_MASK = np.uint64(0x1111111111111111)

# Score threshold = ratio * median score for the text's length - allowance * noise.
_MEDIAN_SCORE_RATIO = 0.5
_NOISE_ALLOWANCE = 3

# Lengths are bucketed into power-of-two bands, and scores into steps of 0.01.
_NUM_LENGTH_BANDS = 32
_SCORE_STEPS = 100

_ASSESSMENT_SCHEMA = "letters array<int>, band int, lang_pred string, score double"


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes: one row of `vectors` per entry in `languages`, sorted alphabetically."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped at 0."""
        *_, predictions, scores = self.assess(texts)
        return predictions, scores

    def assess(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct letters, length band, predicted language and score."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        letters = [pa.array([], pa.list_(pa.int64()))]
        bands = np.zeros(len(texts), np.int64)
        languages = np.array(self.languages, object)
        prototype_norms = np.linalg.norm(self.vectors, axis=1)
        for start in range(0, len(texts), _TEXTS_PER_BLOCK):
            block = texts[start : start + _TEXTS_PER_BLOCK]
            trigrams, text_ids, counts = _count_trigrams(block, np.arange(len(block)))
            letters.append(_distinct_letters(trigrams, text_ids, len(block)))
            bands[start : start + len(block)] = _length_bands(
                text_ids, counts, len(block)
            )
            if not self.languages:
                continue
            profiles = _bundle_trigrams(
                trigrams, text_ids, counts, (len(block), self.vectors.shape[1])
            )
            profile_norms = np.linalg.norm(profiles, axis=1)
            rows = np.flatnonzero(profile_norms)
            cosines = (
                profiles[rows]
                @ self.vectors.T
                / np.outer(profile_norms[rows], prototype_norms)
            )
            predictions[start + rows] = languages[cosines.argmax(axis=1)]
            scores[start + rows] = cosines.max(axis=1).clip(0, 1)
        return pa.concat_arrays(letters), bands, predictions, scores


@dataclass(frozen=True)
class _ScoreThresholds:
    """Minimum scores by language and length band, plus the letters seen in multiple texts."""

    by_language: dict[str, np.ndarray]
    alphabet: np.ndarray
    min_score: float

    def accept(
        self, letters: pa.ListArray, *assessment: np.ndarray | pa.Array
    ) -> np.ndarray:
        """Return a mask of the texts to keep, given the output of `Prototypes.assess`."""
        bands, predictions, scores = map(np.asarray, assessment)
        in_alphabet = np.isin(letters.flatten().to_numpy(), self.alphabet)
        has_known_letter = np.isin(
            np.arange(len(letters)), letters.value_parent_indices().filter(in_alphabet)
        )
        thresholds = self.by_language
        min_score = self.min_score
        required = [
            thresholds[lang][band] if lang in thresholds else min_score
            for lang, band in zip(predictions, bands)
        ]
        return (
            (predictions != UNDETERMINED)
            & (scores >= required)
            & (has_known_letter | (scores >= min_score))
        )


def learn_prototypes(
    docs: DataFrame,
    *,
    dimensions: int = 2048,
    max_languages: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> Prototypes:
    """Aggregate the trigrams of all labelled texts into one prototype per language.

    Rows with no label or no letters are ignored, and duplicate rows count each time. Trigrams are
    counted and bundled on the executors; only `dimensions` values per language are collected.
    Raises ValueError above `max_languages` distinct labels, which suggests the wrong column.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def count_slices(slices: Iterator[list[pa.Array]]) -> Iterator[pa.Table]:
        for texts, languages in slices:
            for start in range(0, len(texts), _TEXTS_PER_BLOCK):
                block = slice(start, start + _TEXTS_PER_BLOCK)
                labels = languages[block].dictionary_encode()
                trigrams, label_ids, counts = _count_trigrams(
                    texts[block], labels.indices.to_numpy()
                )
                yield pa.table(
                    {
                        "lang": labels.dictionary.take(label_ids),
                        "gram": trigrams,
                        "n": counts,
                    }
                )

    def bundle_slices(slices: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for languages, trigrams, counts in slices:
            labels = languages.dictionary_encode()
            shape = (len(labels.dictionary), dimensions)
            order = np.argsort(trigrams.to_numpy())
            sums = _bundle_trigrams(
                *(c.to_numpy()[order] for c in (trigrams, labels.indices, counts)),
                shape,
            )
            label_ids, axes = np.indices(shape).reshape(2, -1)
            yield labels.dictionary.take(label_ids), axes, sums.ravel()

    labelled = docs.where(isnotnull(language_column)).select(
        text_column, language_column
    )
    trigram_counts = (
        map_slices(
            labelled,
            lambda slices: combine_counts(count_slices(slices)),
            "lang string, trigram bigint, n bigint",
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("n"))
    )
    prototypes = (
        map_slices(trigram_counts, bundle_slices, "lang string, axis int, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("vector"))
    )
    collected = prototypes.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(collected) > max_languages:
        raise ValueError(
            f"{language_column} has more than {max_languages} different values"
        )
    vectors = (
        collected["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return Prototypes(tuple(collected["lang"].to_pylist()), vectors)


def identify_language(
    docs: DataFrame, prototypes: Prototypes, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's cosine similarity to that language's prototype.

    Null texts and texts without letters get `und` and 0, as do all texts if no language was
    learned. Ties are broken alphabetically. Rows are scored independently, without a shuffle.
    Existing columns with the output names are replaced.
    """
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(prototypes)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, lambda texts: prototypes_bc.value.nearest(texts), [text_column], schema
    )


def drop_unidentified(
    docs: DataFrame,
    prototypes: Prototypes,
    *,
    labelled: DataFrame | None = None,
    min_score: float = 0.06,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Keep rows whose text has a letter and meets the score threshold for its language and length.

    The threshold is half the median score of the `labelled` texts (default: `docs`) of that
    language and length, minus three times the noise between unrelated profiles. It is too low to
    reject texts of only a word or two. A text with no letter that appears in multiple labelled
    texts must also reach `min_score`, which is just above the noise level. If no language was
    learned, only texts without letters are dropped.

    Rows of `docs` that were scored while fitting the thresholds are rescored only if they match a
    bitmap filter of the rejected texts. Text is never shuffled or persisted.
    """
    if not prototypes.languages:
        return docs.where(col(text_column).rlike(r"\p{L}"))
    already_scored = lit(False)
    if labelled is None and language_column in docs.columns:
        labelled = docs
        already_scored = isnotnull(language_column)
    elif labelled is None:
        labelled = docs.withColumn(language_column, lit(None).cast("string"))
    labelled = labelled.where(isnotnull(language_column)).select(
        text_column, language_column
    )
    learned_thresholds, rejected_filter = _learn_thresholds(
        labelled.toDF("text", "lang"), prototypes, min_score
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (prototypes, learned_thresholds)
    )

    def compute_accepted(
        texts: pa.Array, is_scored: pa.Array, positions: pa.Array
    ) -> list[np.ndarray]:
        model, thresholds = model_bc.value
        accepted = np.asarray(is_scored) & ~rejected_filter.may_hold(positions)
        to_score = np.flatnonzero(~accepted)
        accepted[to_score] = thresholds.accept(*model.assess(texts.take(to_score)))
        return [accepted]

    accepted_col = unique_column_name(docs, "known")
    inputs = [
        text_column,
        already_scored,
        rejected_filter.position(xxhash64(text_column)),
    ]
    return (
        with_computed_columns(docs, compute_accepted, inputs, f"{accepted_col} boolean")
        .where(accepted_col)
        .drop(accepted_col)
    )


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's vector as packed bits, where a set bit represents -1."""
    positions = np.arange(3)[:, None]
    codes = (trigrams >> positions * _LETTER_BITS) % (1 << _LETTER_BITS)
    letters, inverse = np.unique(codes, return_inverse=True)
    vectors = mix64(
        (((letters[:, None] + 1) << 32) + np.arange(dimensions // 64)).view(np.uint64)
    )
    last, middle, first = (
        np.roll(vectors, position, axis=1)[inverse[position]] for position in range(3)
    )
    return (first ^ middle ^ last).view(np.uint8)


def _learn_thresholds(
    labelled: DataFrame, prototypes: Prototypes, min_score: float
) -> tuple[_ScoreThresholds, IdFilter]:
    """Fit thresholds on the labelled texts and return them with a filter of rejected text hashes."""
    sc = labelled.sparkSession.sparkContext
    prototypes_bc = sc.broadcast(prototypes)
    scored = with_computed_columns(
        labelled,
        lambda texts: prototypes_bc.value.assess(texts),
        ["text"],
        _ASSESSMENT_SCHEMA,
    )
    scored = scored.withColumn("id", xxhash64("text")).drop("text")
    with scratch_table(scored, "language-scores") as scored:
        thresholds = _compute_thresholds(scored, prototypes.vectors.shape[1], min_score)
        thresholds_bc = sc.broadcast(thresholds)
        inputs = ["letters", "band", "lang_pred", "score"]
        flagged = with_computed_columns(
            scored,
            lambda *columns: [thresholds_bc.value.accept(*columns)],
            inputs,
            "accepted boolean",
        )
        with scratch_table(
            flagged.where("NOT accepted").select("id"), "rejected-texts"
        ) as rejected:
            return thresholds, IdFilter(rejected)


def _compute_thresholds(
    scored: DataFrame, dimensions: int, min_score: float
) -> _ScoreThresholds:
    """Compute thresholds, collecting only a score histogram and the letters in multiple texts."""
    bin_key = col("band") * (_SCORE_STEPS + 1) + floor(col("score") * _SCORE_STEPS)
    scores = scored.where(size("letters") > 0).select(
        col("lang").cast("string"), bin_key
    )
    bin_counts = (
        scores.toDF("lang", "key").groupBy("lang", "key").agg(count("*").alias("n"))
    )
    thresholds, noise = {}, dimensions**-0.5
    for language, group in bin_counts.toArrow().to_pandas().groupby("lang"):
        histogram = np.bincount(
            group.key, group.n, _NUM_LENGTH_BANDS * (_SCORE_STEPS + 1)
        ).reshape(_NUM_LENGTH_BANDS, -1)
        thresholds[language] = (
            _MEDIAN_SCORE_RATIO * _median_scores_by_band(histogram)
            - _NOISE_ALLOWANCE * noise
        )

    letter_counts = (
        scored.select(explode("letters").alias("letter")).groupBy("letter").count()
    )
    alphabet = letter_counts.where(col("count") > 1).toArrow()["letter"].to_numpy()
    return _ScoreThresholds(thresholds, alphabet, min_score)


def _median_scores_by_band(histogram: np.ndarray) -> np.ndarray:
    """Return the median score per band from a (band, score) histogram, interpolating empty bands."""

    def compute_medians(counts: np.ndarray) -> np.ndarray:
        cumulative = counts.cumsum(axis=1)
        return (2 * cumulative >= cumulative[:, -1:]).argmax(axis=1) / _SCORE_STEPS

    # Scores increase with length, so use the median pooled with shorter bands as a lower bound.
    # This stops a band that contains only junk from setting its own low threshold.
    medians = np.maximum(
        compute_medians(histogram), compute_medians(histogram.cumsum(axis=0))
    )
    bands = np.arange(_NUM_LENGTH_BANDS)
    non_empty = np.flatnonzero(histogram.any(axis=1))
    # Below the shortest observed band, scores scale with the square root of the length.
    scale = np.sqrt(2.0 ** np.minimum(bands - non_empty[0], 0))
    return np.interp(bands, non_empty, medians[non_empty]) * scale


def _length_bands(text_ids: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """Bucket texts by log2 of their effective trigram count, which repetition does not inflate."""
    weight_sums, square_sums = (
        np.bincount(text_ids, values, n_texts) for values in (np.sqrt(counts), counts)
    )
    return np.log2(np.maximum(weight_sums**2 / np.maximum(square_sums, 1), 1)).astype(
        np.int64
    )


def _distinct_letters(
    trigrams: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    middle_letters = (trigrams >> _LETTER_BITS) % (1 << _LETTER_BITS)
    keys = np.sort(
        pa.array(text_ids << _LETTER_BITS | middle_letters).unique().to_numpy()
    )
    text_ids, letters = np.divmod(keys, 1 << _LETTER_BITS)
    return to_list_array(letters, np.searchsorted(text_ids, np.arange(n_texts + 1)))


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table from code point to lowercase code point, with 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    letters = [code for code in range(1 << _LETTER_BITS) if chr(code).isalpha()]
    table[letters] = [ord(chr(code).lower()[0]) for code in letters]
    return table


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return trigrams, group ids and counts, sorted by trigram.

    Each run of non-letters is collapsed into a single separator.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    alphabet, letters = _factorize_letters("".join(padded))
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    is_separator = letters == 0
    is_redundant = np.append(False, is_separator[1:] & is_separator[:-1])
    is_redundant[offsets[:-1]] = False
    letters = letters[~is_redundant]
    lengths = np.diff(offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets))

    # A small alphabet allows narrower keys, which are faster to build and sort.
    bit_width = (len(alphabet) - 1).bit_length()
    keys = letters[:-2].astype(
        np.int32 if 3 * bit_width + _TEXT_BITS < 32 else np.int64
    )
    for next_letters in letters[1:-1], letters[2:]:
        keys <<= bit_width
        keys |= next_letters
    keys <<= _TEXT_BITS
    keys |= np.repeat(group_ids.astype(np.uint8), lengths)[1:-1]
    keys.sort()
    keys, counts = _run_length_encode(keys)

    trigram_codes, group_counts = _run_length_encode(keys >> _TEXT_BITS)
    first, middle, last = (
        alphabet[(trigram_codes >> n * bit_width) % (1 << bit_width)] for n in (2, 1, 0)
    )
    trigrams = np.repeat(
        (first << _LETTER_BITS | middle) << _LETTER_BITS | last, group_counts
    )
    # Consecutive separators remain only at text boundaries, so drop trigrams that contain them.
    is_valid = np.repeat((middle != 0) | (first != 0) & (last != 0), group_counts)
    return (
        trigrams[is_valid],
        keys[is_valid].astype(np.int64) & (_TEXTS_PER_BLOCK - 1),
        counts[is_valid],
    )


def _factorize_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted distinct `_lowercase_letter_table` values and each character's index."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<i4").astype(np.intp)
    seen = np.zeros(codes.max() + 1, bool)
    seen[codes] = True
    distinct_codes = np.flatnonzero(seen)
    alphabet, inverse = np.unique(
        _lowercase_letter_table()[distinct_codes], return_inverse=True
    )
    code_to_index = np.zeros(len(seen), np.min_scalar_type(len(alphabet)))
    code_to_index[distinct_codes] = inverse
    return alphabet.astype(np.int64), code_to_index.take(codes)


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return sorted_values.take(offsets[:-1]), np.diff(offsets)


def _bundle_trigrams(
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each group. `trigrams` must be sorted."""
    distinct, group_counts = _run_length_encode(trigrams)
    offsets = lengths_to_offsets(group_counts)
    # Integer weights sum exactly, so results do not depend on how texts are batched.
    weights = np.rint(4 * np.sqrt(counts)).astype(np.int64)

    sums = np.zeros(shape)
    for start in range(0, len(distinct), _TRIGRAMS_PER_TABLE):
        bounds = offsets[start : start + _TRIGRAMS_PER_TABLE + 1]
        batch = slice(bounds[0], bounds[-1])
        bits = trigram_bits(distinct[start : start + _TRIGRAMS_PER_TABLE], shape[1])
        sums -= 2 * _sum_bits(
            bits,
            offsets_to_segment_ids(bounds),
            group_ids[batch],
            weights[batch],
            shape[0],
        )
    sums += np.bincount(group_ids, weights, shape[0])[:, None]
    return sums


def _sum_bits(
    bits: np.ndarray,
    rows: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Return the weighted sum of each group's `rows` of the packed `bits`.

    Each group uses few rows, and most of them have the same weight. Rows of equal weight are
    summed while still packed, so only the partial sums need to be unpacked and multiplied.
    """
    # The last row stays zero and pads partial sums that have too few rows.
    counters = np.zeros((len(bits) + 1, 4, bits.shape[1] // 8), np.uint64)
    for bit in range(4):
        np.bitwise_and(
            bits.view(np.uint64) >> (3 - bit),
            _NIBBLE_LOW_BIT_MASK,
            out=counters[:-1, bit],
        )

    weight_range = weights.max() + 1
    keys, rows = np.divmod(
        np.sort((group_ids * weight_range + weights) * len(bits) + rows), len(bits)
    )
    keys, run_lengths = _run_length_encode(keys)
    n_sums = -(-run_lengths // _VECTORS_PER_PARTIAL_SUM)
    terms = np.full((n_sums.sum(), _VECTORS_PER_PARTIAL_SUM), len(bits))
    terms.put(
        concat_ranges(
            lengths_to_offsets(n_sums)[:-1] * _VECTORS_PER_PARTIAL_SUM, run_lengths
        ),
        rows,
    )
    sum_group_ids, sum_weights = np.divmod(np.repeat(keys, n_sums), weight_range)
    sum_weights = sum_weights.astype(
        np.float32 if weights.sum() < 1 << 24 else np.float64
    )

    totals = np.zeros((n_groups, 2, 4 * bits.shape[1]), sum_weights.dtype)
    bounds = np.searchsorted(sum_group_ids, np.arange(n_groups + 1))
    for group_id in np.flatnonzero(np.diff(bounds)):
        group_slice = slice(bounds[group_id], bounds[group_id + 1])
        sums = counters.take(terms[group_slice].T, axis=0).sum(axis=0).view(np.uint8)
        sums = sums.reshape(len(sums), -1)
        for nibble, values in enumerate((sums >> 4, sums & 15)):
            totals[group_id, nibble] = sum_weights[group_slice] @ values.astype(
                totals.dtype
            )
    return totals.reshape(n_groups, 8, -1).swapaxes(1, 2).reshape(n_groups, -1)
