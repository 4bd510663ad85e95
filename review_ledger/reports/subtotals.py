"""Cube of the full review history by quarter, reviewer group and risk category."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import quarter_name, quarter_start
from review_ledger.functions.measures import average_risk, reviewer_group, total_risk
from review_ledger.operators.accounts import with_accounts, with_staff_flag
from review_ledger.operators.tallies import sum_metrics, sums, aggregate_reviews

ALL_LABEL = "all"

# These columns are never null for an included review, so null can mark a subtotal.
_CUBE_DIMENSIONS = ("quarter", "is_staff", "category_no")

_CELLS_PER_MASK = 63


def contribution_subtotals(
    reviews: DataFrame, reviewers: DataFrame, bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Return totals by quarter, reviewer group and risk category, with subtotals labeled `all`.

    Distinct reviewer and add-on counts are exact at every level. A cube over the reviews with two
    distinct counts would expand each row 24 times. Instead, each ID is reduced to one row per
    quarter plus an all-time row, with bitmasks of the groups, categories and subtotals it is in.
    """
    # Bands with the same name map to one category, identified by the first band's index.
    category_by_band = lit([bands.categories.index(name) for name in bands.categories])
    dated_reviews = (
        reviews.filter(isnotnull("reviewed_at"))
        .withColumn("quarter", quarter_start("reviewed_at"))
        .withColumn("category_no", get(category_by_band, bands.band_no()))
    )
    reviewer_totals = with_accounts(
        aggregate_reviews(dated_reviews, "reviewer_id", "quarter", "category_no"),
        reviewers,
    )
    totals = _expand_grouping_sets(
        sum_metrics(reviewer_totals, *_CUBE_DIMENSIONS), *_CUBE_DIMENSIONS
    )
    reviewer_counts = _count_distinct_ids(
        reviewer_totals, "reviewer_id", bands, "reviewer_count"
    )
    addon_counts = _count_distinct_ids(
        with_staff_flag(dated_reviews, reviewers), "addon_id", bands, "addon_count"
    )

    labels = {
        "quarter_name": quarter_name("quarter"),
        "reviewer_group": when(isnotnull("is_staff"), reviewer_group()),
        "risk_category": bands.category("category_no"),
    }
    return (
        totals.unionByName(reviewer_counts, allowMissingColumns=True)
        .unionByName(addon_counts, allowMissingColumns=True)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *sums(),
            zeroifnull(F.sum("reviewer_count")).alias("reviewer_count"),
            zeroifnull(F.sum("addon_count")).alias("addon_count"),
        )
        .select(
            *(
                coalesce(label, lit(ALL_LABEL)).alias(name)
                for name, label in labels.items()
            ),
            "review_count",
            "reviewer_count",
            "addon_count",
            total_risk(),
            average_risk(),
            "points",
        )
    )


def _count_distinct_ids(
    df: DataFrame, id_column: str, bands: RiskBands, output_column: str
) -> DataFrame:
    """Return partial counts in `output_column` that sum to each cube cell's distinct ID count."""
    categories = range(len(bands.categories))
    cube_cells = list(product((False, True, None), (*categories, None)))
    cells_by_mask = {
        f"mask_{offset}": cube_cells[offset : offset + _CELLS_PER_MASK]
        for offset in range(0, len(cube_cells), _CELLS_PER_MASK)
    }

    def build_bitmask(mask_name: str) -> Column:
        bitmask_lookup = [
            sum(
                1 << bit
                for bit, (group, category) in enumerate(cells_by_mask[mask_name])
                if group in (is_staff, None) and category in (category_no, None)
            )
            for is_staff, category_no in product((False, True), categories)
        ]
        lookup_index = col("is_staff").cast("int") * len(categories) + col(
            "category_no"
        )
        return get(lit(bitmask_lookup), lookup_index).alias(mask_name)

    cell_flags = [
        struct(
            lit(group).cast("boolean").alias("is_staff"),
            lit(category).cast("int").alias("category_no"),
            (col(mask_name).bitwiseAND(1 << bit) != 0).alias("occurs"),
        )
        for mask_name in cells_by_mask
        for bit, (group, category) in enumerate(cells_by_mask[mask_name])
    ]
    rows_with_id = df.filter(isnotnull(id_column))
    return (
        _expand_grouping_sets(
            rows_with_id.select(
                id_column, "quarter", *map(build_bitmask, cells_by_mask)
            ),
            "quarter",
        )
        .groupBy(id_column, "quarter")
        .agg(*(bit_or(mask_name).alias(mask_name) for mask_name in cells_by_mask))
        .groupBy("quarter", *cells_by_mask)
        .agg(count("*").alias(output_column))
        .select("quarter", output_column, inline(array(*cell_flags)))
        .filter("occurs")
        .drop("occurs")
    )


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Emit each row once per subset of `dimensions`, with that subset's columns set to null."""
    for dimension in dimensions:
        df = df.withColumn(dimension, explode(array(dimension, lit(None))))
    return df
