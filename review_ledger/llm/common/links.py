"""A similarity self-join over hash buckets that counts links without materializing pairs.

1. Items with identical content are deduplicated into one equivalence class, so exact duplicates
   add no further cost.
2. Classes are shuffled by bucket key, without their content. The smallest id in a shared bucket
   is its anchor, and all buckets with the same anchor form a group. Similar items mostly share
   anchors, so their content is shuffled to a few groups instead of to every bucket.
3. Large groups are split into blocks, and each pair of blocks is compared in a tile of bounded
   size. Very large groups are first pruned of items that provably match no other in the group.
4. Each tile verifies the pairs that share one of its anchor's buckets and no bucket of a smaller
   anchor, so every candidate pair is counted exactly once. It returns one row per item: its link
   count within the tile, and the smallest id reachable through those links.
5. Those rows are aggregated and merged into connected components.

Counting the links among `n` distinct but similar items takes `n * n` comparisons. These are
distributed across the tiles and computed as matrix products.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from review_ledger.llm.common.arrays import intersection_sizes
from review_ledger.llm.common.components import connected_components
from review_ledger.llm.common.id_filter import IdFilter
from review_ledger.llm.common.tasks import byte_sizes, with_computed_columns
from review_ledger.operators.joins import SkewedKey, lookup_join
from review_ledger.sources.files import materialize, scratch_table

BLOCK_ROWS = 512
_BLOCK_BYTES = 2 << 20

# Below this block size, the cost of replicating rows outweighs the benefit of more tiles.
_MIN_BLOCK_ROWS = 160

# Above this many blocks, replicating a group costs far more than pruning its isolated items.
_LARGE_GROUP_BLOCKS = 32

_TILE_KEYS = ("anchor", "low_block", "high_block")


@dataclass(frozen=True)
class Similarity:
    """Defines how content is hashed and compared.

    `bucket_keys` returns a list of 64-bit keys per content value; a value with no keys is never
    linked, even to its exact duplicates. `verify` returns a symmetric boolean matrix marking the
    similar pairs. `loners` takes a DataFrame of `id, content` and returns the `id` of items that it
    can prove, without pairwise comparison, are similar to no other item in that DataFrame.
    """

    bucket_keys: Callable[[pa.Array], pa.ListArray]
    verify: Callable[[pa.Array], np.ndarray]
    loners: Callable[[DataFrame], DataFrame] | None = None


def content_digest(content: Column) -> Column:
    """Return a 128-bit hash of the content."""
    return struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )


def link_similar(
    items: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Link similar `id, content` items and return `id, n_rows, n_links, component` for each id.

    The `n_rows` rows that share an id are treated as one item, using the content with the lowest
    digest. A null id is never linked.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame, purpose: str) -> DataFrame:
            return stack.enter_context(scratch_table(df, purpose))

        with scratch_table(_hash_items(items, similarity), "hashed-items") as hashed:
            ids = materialize(_deduplicate_ids(hashed), "item-ids")
            classes = checkpoint(_group_by_content(ids, hashed), "classes")
        candidates = checkpoint(
            _attach_buckets(
                classes, checkpoint(_find_shared_buckets(classes), "buckets")
            ),
            "placed",
        )
        large_groups = checkpoint(
            _find_large_groups(candidates, block_rows), "large-groups"
        )
        oversized_groups = large_groups.filter(col("blocks") > _LARGE_GROUP_BLOCKS)
        if similarity.loners and not oversized_groups.isEmpty():
            members = checkpoint(
                _get_group_members(oversized_groups, candidates), "crowded"
            )
            isolated = members.join(
                similarity.loners(_with_contents(members, items)), "id", "semi"
            )
            candidates = checkpoint(_remove_from_groups(candidates, isolated), "placed")
            large_groups = checkpoint(
                _find_large_groups(candidates, block_rows), "large-groups"
            )
        links = checkpoint(
            _verify_candidates(items, candidates, large_groups, similarity), "links"
        )
        linked_classes = materialize(
            _attach_link_results(classes, links), "linked-classes"
        )

    return lookup_join(
        ids, linked_classes, ["digest"], spread_by=["id"], how="left"
    ).select(
        "id",
        "n_rows",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component"),
    )


def _hash_items(items: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_sizes_and_keys(contents: pa.Array) -> tuple:
        return byte_sizes(contents), similarity.bucket_keys(contents)

    keyed = with_computed_columns(
        items, compute_sizes_and_keys, ["content"], "size bigint, keys array<bigint>"
    )
    digest = content_digest(col("content")).alias("digest")
    is_linkable = isnotnull("id") & (size("keys") > 0)
    return keyed.select("id", digest, "size", "keys", is_linkable.alias("linkable"))


def _deduplicate_ids(hashed: DataFrame) -> DataFrame:
    """Return each id's row count and content digest (null if not linkable), dropping the keys."""
    digest = when(col("item.linkable"), col("item.digest"))
    return (
        hashed.groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            F.min(struct("digest", "linkable")).alias("item"),
        )
        .select("id", "n_rows", digest.alias("digest"))
    )


def _group_by_content(ids: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return the smallest id, item count, size and bucket keys for each digest in `ids`."""
    members = ids.filter(isnotnull("digest")).select("digest", "id")
    contents = hashed.filter("linkable").select("digest", "size", "keys")
    return (
        members.unionByName(contents, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("id").alias("copies"),
            first("size", ignorenulls=True).alias("size"),
            first("keys", ignorenulls=True).alias("keys"),
        )
        .filter(col("copies") > 0)
    )


def _explode_bucket_keys(classes: DataFrame) -> DataFrame:
    return classes.select("id", explode("keys").alias("key"))


def _find_shared_buckets(classes: DataFrame) -> DataFrame:
    return (
        _explode_bucket_keys(classes)
        .groupBy("key")
        .agg(F.min("id").alias("anchor"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )


def _attach_buckets(classes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the classes that share at least one bucket, each with its list of shared buckets."""
    return (
        lookup_join(_explode_bucket_keys(classes), buckets, ["key"], spread_by=["id"])
        .groupBy("id")
        .agg(collect_list(struct("key", "anchor")).alias("buckets"))
        .join(classes.drop("keys"), "id")
    )


def _explode_anchors(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("anchor", explode(array_distinct("buckets.anchor")))


def _find_large_groups(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Return the groups to split, with enough blocks to bound tile size and mitigate task skew."""
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = max(_MIN_BLOCK_ROWS, candidates.count() / num_partitions)
    block_fraction = least(
        lit(1.0), greatest(col("size") / _BLOCK_BYTES, lit(1 / block_rows))
    )
    blocks_for_skew = least(
        floor(count("*") / rows_per_task), lit(math.isqrt(num_partitions))
    )
    num_blocks = greatest(ceil(F.sum(block_fraction)), blocks_for_skew)
    groups = (
        _explode_anchors(candidates).groupBy("anchor").agg(num_blocks.alias("blocks"))
    )
    # Two blocks fit in one tile, so splitting such a group would only replicate its rows.
    return groups.filter(col("blocks") > 2)


def _get_group_members(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the classes that belong to any of `groups`, each with those groups' `anchors`."""
    members = lookup_join(
        _explode_anchors(candidates), groups, ["anchor"], spread_by=["id"], how="semi"
    )
    return members.groupBy("id", "digest").agg(collect_list("anchor").alias("anchors"))


def _remove_from_groups(candidates: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove each class in `removals` from the groups listed in its `anchors`."""

    def should_keep(bucket: Column) -> Column:
        return isnull("anchors") | ~array_contains("anchors", bucket.anchor)

    return (
        candidates.join(removals.select("id", "anchors"), "id", "left")
        .withColumn("buckets", F.filter("buckets", should_keep))
        .filter(size("buckets") > 0)
        .drop("anchors")
    )


def _with_contents(classes: DataFrame, items: DataFrame) -> DataFrame:
    prefiltered = IdFilter(classes).mark(items, col("id"), "wanted").filter("wanted")
    return (
        prefiltered.select(
            "id", content_digest(col("content")).alias("digest"), "content"
        )
        .dropDuplicates(["id", "digest"])
        .join(classes, ["id", "digest"])
    )


def _verify_candidates(
    items: DataFrame,
    candidates: DataFrame,
    large_groups: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    anchor_key = SkewedKey(_explode_anchors(candidates), ["anchor"], ["id"])
    num_blocks = coalesce("blocks", lit(1))
    return (
        anchor_key.join(
            _explode_anchors(_with_contents(candidates, items)), large_groups, "left"
        )
        .withColumn("block", pmod(xxhash64("id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *("anchor", "block", "id", "copies", "content"),
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            F.filter("buckets", lambda bucket: bucket.anchor <= col("anchor")).alias(
                "buckets"
            ),
        )
        # Range partitioning balances rows across tasks; hashing could co-locate large tiles.
        .repartitionByRange(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda key, tile: _compute_tile_links(
                *(part.as_py() for part in key), tile, similarity
            ),
            "id bigint, parent bigint, n_links bigint",
        )
    )


def _compute_tile_links(
    anchor: int, low_block: int, high_block: int, tile: pa.Table, similarity: Similarity
) -> pa.Table:
    pair_mask = _owned_pair_mask(anchor, tile["buckets"].combine_chunks())
    if low_block != high_block:
        block_ids = tile["block"].to_numpy()
        pair_mask &= block_ids[:, None] != block_ids
    candidate_rows = np.flatnonzero(pair_mask.any(axis=1))
    tile = tile.take(candidate_rows)
    adjacency = pair_mask[candidate_rows][:, candidate_rows]
    if len(candidate_rows):
        adjacency &= similarity.verify(tile["content"].combine_chunks())

    ids = tile["id"].to_numpy()
    n_links = adjacency @ tile["copies"].to_numpy()
    result = pa.table(
        {"id": ids, "parent": _label_components(ids, adjacency), "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _owned_pair_mask(anchor: int, buckets: pa.ListArray) -> np.ndarray:
    """Return a mask of row pairs that share a bucket of this anchor and none of a smaller one."""
    keys, anchors = (field.to_numpy() for field in buckets.flatten().flatten())
    row_indices = pc.list_parent_indices(buckets).to_numpy()
    count_shared = partial(intersection_sizes, sets=len(buckets))
    is_owned = anchors == anchor
    pair_mask = count_shared(keys[is_owned], row_indices[is_owned]) > 0
    if not is_owned.all():
        pair_mask &= count_shared(keys[~is_owned], row_indices[~is_owned]) == 0
    np.fill_diagonal(pair_mask, False)
    return pair_mask


def _label_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = ids
    while len(labels):
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return labels


def _attach_link_results(classes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.filter(col("parent") < col("id")))
    return (
        classes.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
