"""Distributed connected components for graphs that do not fit on a single machine."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from review_ledger.operators.joins import SkewedKey
from review_ledger.sources.files import materialize, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id, component` for every non-root node, where `component` is the root (minimum) id.

    `edges` has columns `id` and `parent`, with `parent < id`. Each iteration applies pointer
    jumping: a node's edge to its smallest parent is redirected to its grandparent, and its other
    edges are rewired to connect the parents of their endpoints. Path lengths halve each time until
    only star graphs remain. Each iteration is checkpointed, replacing the previous checkpoint.
    """
    with ExitStack() as checkpoints:
        edges = edges.select("id", "parent")
        while True:
            with checkpoints.pop_all():
                edges = checkpoints.enter_context(scratch_table(_step(edges), "edges"))
            if edges.filter("moved").isEmpty():
                return materialize(
                    edges.select("id", col("parent").alias("component")), "stars"
                )


def _step(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("id").agg(F.min("parent").alias("lowest"))
    grandparents = min_parents.select(
        col("id").alias("parent"), col("lowest").alias("grandparent")
    )
    joined = SkewedKey(edges, ["id"], ["parent"]).join(edges, min_parents)
    joined = SkewedKey(edges, ["parent"], ["id"]).join(joined, grandparents, "left")

    is_min_parent = col("parent") == col("lowest")
    src = when(is_min_parent, col("id")).otherwise(col("lowest"))
    dst = coalesce("grandparent", "parent")
    return (
        joined.filter(src != dst)
        .select(
            greatest(src, dst).alias("id"),
            least(src, dst).alias("parent"),
            (~is_min_parent | isnotnull("grandparent")).alias("moved"),
        )
        .groupBy("id", "parent")
        .agg(bool_or("moved").alias("moved"))
    )
