"""Distributed exchange clustering over the full vocabulary, using each word's exact counts.

In each sweep, tasks choose the best class for the words in their blocks, given the class bigram
counts. Neighbours that move concurrently can cancel each other's gain, so moves are accepted only
if the recomputed likelihood improves. Otherwise the sweep is retried with half as many eligible
words, and the rest are deferred to later sweeps (Uszkoreit and Brants, 2008). Hubs have the largest
effect, so they are reassigned sequentially afterwards.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_ledger.llm.brown import exchange
from review_ledger.llm.brown.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockStore,
    dispatch_messages,
    pack,
    unpack,
)
from review_ledger.llm.common import arrays
from review_ledger.llm.common.tasks import map_slices
from review_ledger.sources.files import materialize

_WORDS_PER_PRODUCT = 1024

# Each word hashes to a schedule slot in this range. The hash is reseeded after each full pass.
_SCHEDULE_RANGE = 1 << 62


def run_exchange_sweeps(
    store: BlockStore,
    block_ids_df: DataFrame,
    hub_bigrams: np.ndarray,
    hub_classes: np.ndarray,
    suffix_classes: np.ndarray,
    num_classes: int,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Cluster the hubs and the words of the blocks in `block_ids_df`.

    Return a DataFrame of `word, ending, n, class`, the hub classes and the class bigram counts.
    Words start in the class of their suffix bucket. Sweeps stop early once no word has a better
    class, and continue past `max_sweeps` until every word has been evaluated at least once.
    """
    num_hubs = len(hub_bigrams)
    num_units = num_hubs + num_classes
    class_dtype = np.min_scalar_type(num_classes)

    def initialize_classes(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for (block_ids,) in batches:
            for block_id in block_ids.to_pylist():
                word_classes = suffix_classes[store.read(block_id).endings].astype(
                    class_dtype
                )
                yield store.announce(
                    block_id, word_classes, pack(word_classes, np.zeros(1))
                )

    def count_block_bigrams(block_id: int, messages: list[tuple]) -> tuple:
        block, (word_classes, num_moved) = store.read(block_id), unpack(messages[0][1])
        neighbour_classes = np.frombuffer(
            b"".join(data for _, data in messages[1:]), class_dtype
        )
        rows = np.repeat(
            2 * word_classes.astype(np.int64)[:, None] + [0, 1], np.diff(block.offsets)
        )
        columns = np.r_[
            np.arange(num_hubs), num_hubs + neighbour_classes.astype(np.int64)
        ][block.neighbours]
        sums = np.bincount(
            rows * num_units + columns, block.counts, 2 * num_classes * num_units
        )
        repeats = np.bincount(word_classes, block.repeats, num_classes)
        sums.reshape(num_classes, 2, num_units)[:, 0, num_hubs:] += np.diag(repeats)
        return (
            [pack(word_classes, neighbour_classes)],
            [block_id],
            [pack(np.r_[sums, num_moved].astype(np.int64))],
        )

    def accumulate(sums: np.ndarray, payloads: pa.Array) -> None:
        for data in payloads.to_pylist():
            sums += unpack(data)[0]

    def apply_updates(messages_df: DataFrame) -> tuple[DataFrame, np.ndarray, float]:
        """Deliver class updates and return the block state, bigram counts and number of moves.

        The bigram counts have one unit per hub, with all other words aggregated by class.
        """
        schema = "classes binary, block int, sums binary"
        state_df = materialize(
            dispatch_messages(messages_df, store.size, count_block_bigrams, schema),
            "word-classes",
        )
        num_partitions = state_df.sparkSession.sparkContext.defaultParallelism
        sums = aggregate_count_vector(
            state_df.select("sums").coalesce(num_partitions),
            accumulate,
            2 * num_classes * num_units + 1,
        )
        context_counts = sums[:-1].reshape(num_classes, 2, num_units)
        return (
            state_df,
            np.block(
                [
                    [hub_bigrams, context_counts[:, 1, :num_hubs].T],
                    [context_counts[:, 0]],
                ]
            ),
            sums[-1],
        )

    def propose_moves(
        state_df: DataFrame,
        pair_counts: np.ndarray,
        hub_assignments: np.ndarray,
        slots: range,
    ) -> DataFrame:
        seed, first_slot = divmod(slots.start, _SCHEDULE_RANGE)

        def reassign_words(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
            for block_states, block_ids in batches:
                for data, block_id in zip(
                    block_states.to_pylist(), block_ids.to_pylist()
                ):
                    block, (word_classes, neighbour_classes) = store.read(
                        block_id
                    ), unpack(data)
                    word_slots = arrays.mix64(block.words + seed) % _SCHEDULE_RANGE
                    eligible = np.flatnonzero(
                        (word_slots >= first_slot)
                        & (word_slots < first_slot + len(slots))
                    )
                    best_classes = _choose_best_classes(
                        block,
                        eligible,
                        word_classes,
                        np.r_[hub_assignments, neighbour_classes],
                        pair_counts,
                    )
                    yield store.announce(
                        block_id,
                        best_classes,
                        pack(
                            best_classes,
                            (best_classes != word_classes).sum(keepdims=True),
                        ),
                    )

        return map_slices(
            state_df.select("classes", "block"), reassign_words, MESSAGE_SCHEMA
        )

    state_df, bigrams, _ = apply_updates(
        map_slices(block_ids_df, initialize_classes, MESSAGE_SCHEMA)
    )
    assignments = np.r_[hub_classes, np.arange(num_classes)]
    num_sweeps = 0
    next_slot = 0
    window_size = _SCHEDULE_RANGE
    while num_sweeps < max_sweeps or 0 < next_slot < _SCHEDULE_RANGE:
        pair_counts = exchange.class_bigrams(bigrams, assignments, num_classes)
        slots = range(
            next_slot,
            next_slot + min(window_size, _SCHEDULE_RANGE - next_slot % _SCHEDULE_RANGE),
        )
        messages_df = propose_moves(
            state_df, pair_counts, assignments[:num_hubs].astype(class_dtype), slots
        )
        candidate_df, candidate_bigrams, num_moved = apply_updates(messages_df)
        candidate_likelihood = exchange.log_likelihood(
            exchange.class_bigrams(candidate_bigrams, assignments, num_classes)
        )
        # A single move always improves the likelihood, so accept it regardless of rounding error.
        if num_moved > 1 and candidate_likelihood <= exchange.log_likelihood(
            pair_counts
        ):
            window_size = len(slots) // 2
            continue
        state_df, bigrams, prev_assignments = (
            candidate_df,
            candidate_bigrams,
            assignments,
        )
        assignments = exchange.refine_clusters(
            bigrams, prev_assignments, num_classes, num_hubs, max_sweeps=1
        )
        if (
            not num_moved
            and len(slots) == _SCHEDULE_RANGE
            and np.array_equal(assignments, prev_assignments)
        ):
            break
        num_sweeps = num_sweeps + 1
        next_slot = slots.stop
        window_size = window_size if num_moved else _SCHEDULE_RANGE

    def emit_word_classes(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for block_states, block_ids in batches:
            for data, block_id in zip(block_states.to_pylist(), block_ids.to_pylist()):
                block = store.read(block_id)
                yield block.words.view(np.int64), block.endings, block.totals, unpack(
                    data
                )[0]

    schema = "word bigint, ending int, n bigint, class int"
    word_classes_df = map_slices(
        state_df.select("classes", "block"), emit_word_classes, schema
    )
    return (
        word_classes_df,
        assignments[:num_hubs],
        exchange.class_bigrams(bigrams, assignments, num_classes),
    )


def aggregate_count_vector(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Aggregate a single-column DataFrame into a count vector of length `size`.

    `accumulate` adds each batch to its partition's counts in place.
    """

    def count_partition(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        counts = np.zeros(size, np.int64)
        for (values,) in batches:
            accumulate(counts, values)
        cells = np.flatnonzero(counts)
        yield cells, counts[cells]

    counts_df = (
        map_slices(df, count_partition, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    sums = np.zeros(size)
    for batch in counts_df.toArrow().to_batches():
        sums[batch[0].to_numpy()] = batch[1].to_numpy()
    return sums


def _choose_best_classes(
    block: Block,
    eligible: np.ndarray,
    word_classes: np.ndarray,
    neighbour_classes: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    """Return a block's word classes after moving each `eligible` word to its best class."""
    best_classes = word_classes.copy()
    num_classes = len(pair_counts)
    for start in range(0, len(eligible), _WORDS_PER_PRODUCT):
        batch = eligible[start : start + _WORDS_PER_PRODUCT]
        rows = (2 * batch[:, None] + [0, 1]).ravel()
        lengths = block.offsets[rows + 1] - block.offsets[rows]
        bigram_idx = arrays.concat_ranges(block.offsets[rows], lengths)
        cells = (
            np.repeat(np.arange(len(rows)) * num_classes, lengths)
            + neighbour_classes[block.neighbours[bigram_idx]]
        )
        context_counts = np.bincount(
            cells, block.counts[bigram_idx], len(rows) * num_classes
        )
        gains = exchange.move_gains(
            pair_counts,
            word_classes[batch],
            context_counts.reshape(-1, 2, num_classes),
            block.repeats[batch],
        )
        current_gains = gains[np.arange(len(gains)), word_classes[batch]]
        should_move = gains[:, 1:].max(axis=1) > current_gains + 1e-9 * abs(
            current_gains
        )
        best_classes[batch] = np.where(
            should_move, 1 + gains[:, 1:].argmax(axis=1), word_classes[batch]
        )
    return best_classes
