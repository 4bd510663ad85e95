"""Fit risk bands to the observed scores using one-dimensional k-means."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode

from review_ledger.sources.files import materialize

# Midpoints of the default bands, with 200 for the unbounded top band.
DEFAULT_CENTRES = (12.5, 50, 112.5, 200)

# Scores have low cardinality. If they fit in a single partition, an iteration needs no shuffle.
_SCORES_PER_TASK = 500_000


def fit_risk_bands(
    reviews: DataFrame,
    centres: Sequence[float] = DEFAULT_CENTRES,
    *,
    iterations: int = 20,
) -> DataFrame:
    """Run Lloyd's algorithm from ascending `centres` and return statistics for the fitted bands.

    Each score is assigned to its nearest centre, with ties going to the lower one. An empty band
    keeps its centre. The reviews are scanned once to count each distinct score, and each iteration
    is one aggregation over those counts. Centres are fractions, so ties are detected exactly.
    """
    if iterations < 1 or any(low >= high for low, high in pairwise(centres)):
        raise ValueError("need at least one iteration and ascending centres")
    score_counts = materialize(
        reviews.filter(isnotnull("risk")).groupBy("risk").count(), "scores"
    )
    score_counts = score_counts.coalesce(1 + score_counts.count() // _SCORES_PER_TASK)
    current_centres = [Fraction(centre) for centre in centres]
    for _ in range(iterations):
        bands = _assign_to_centres(score_counts, current_centres)
        updated_centres = current_centres.copy()
        for band in bands.collect():
            updated_centres[band.band_no - 1] = (
                Fraction(band.risk_sum) / band.review_count
            )
        if updated_centres == current_centres:
            break
        current_centres = updated_centres

    indexed_centres = posexplode(
        lit([float(centre) for centre in current_centres])
    ).alias("index", "centre")
    return (
        reviews.sparkSession.range(1)
        .select(indexed_centres)
        .select((col("index") + 1).alias("band_no"), "centre")
        .join(bands.drop("risk_sum"), "band_no", "left")
        .fillna(0, ["review_count"])
    )


def _assign_to_centres(
    score_counts: DataFrame, centres: Sequence[Fraction]
) -> DataFrame:
    """Aggregate scores by nearest centre. Centres stay sorted, so midpoints are the boundaries."""
    # Scores have two decimal places, so midpoints can safely be floored to the same precision.
    upper_bounds = [
        Decimal(math.floor((low + high) * 50)).scaleb(-2)
        for low, high in pairwise(centres)
    ]
    band_no = sum(((col("risk") > bound).cast("int") for bound in upper_bounds), lit(1))
    return score_counts.groupBy(band_no.alias("band_no")).agg(
        F.sum(col("risk") * col("count")).alias("risk_sum"),
        F.sum("count").alias("review_count"),
        F.min("risk").alias("min_risk"),
        F.max("risk").alias("max_risk"),
    )
