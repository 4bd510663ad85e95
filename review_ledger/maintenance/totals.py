"""Incrementally maintained daily and quarterly totals per reviewer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnull,
    struct,
    to_date,
    zeroifnull,
)

from review_ledger.functions.dates import month_start, quarter_start
from review_ledger.functions.measures import total_risk
from review_ledger.maintenance import states
from review_ledger.operators.tallies import (
    METRIC_COLUMNS,
    METRIC_SCHEMA,
    sum_metrics,
    to_metrics,
    negate_metrics,
)
from review_ledger.sources.store import TableStore, StoredTable


@dataclass(frozen=True)
class TotalsTable:
    """A stored table of metrics aggregated by reviewer and period.

    `period_columns` derives the table's period and partition columns from `reviewed_at`.
    """

    table: StoredTable
    period_columns: Callable[[], dict[str, Column]]

    def read(self, store: TableStore) -> DataFrame:
        """Read the current totals, with all deltas applied."""
        return self.table.resolve(store.read(self.table))

    def start(self, store: TableStore, reviews: DataFrame) -> None:
        """Write the initial totals, and store each review's state so it can be retracted later."""
        store.append(self.table, _net_tallies(self._tallies(reviews)))
        states.start(store, reviews)

    def apply_changes(self, store: TableStore, changes: DataFrame) -> None:
        """Append deltas that retract each changed review's previous state and add its new one.

        A change is ignored unless it is newer than the last one applied to its review.
        """
        not_deleted = ~col("is_deleted")
        with states.advancing(store, states.changed(changes)) as new_states:
            previous_metrics = self._tallies(
                new_states.select("previous.*").filter(not_deleted)
            )
            deltas = self._tallies(new_states.filter(not_deleted)).union(
                negate_metrics(previous_metrics)
            )
            store.append(self.table, _net_tallies(deltas))
        store.compact(self.table)

    def _tallies(self, reviews: DataFrame) -> DataFrame:
        valid_reviews = reviews.dropna(subset=["reviewer_id", "reviewed_at"])
        return (
            to_metrics(valid_reviews)
            .withColumns(self.period_columns())
            .select(*self.table.columns)
        )


def _net_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the metrics by all non-metric columns, dropping groups whose metrics all net to zero."""
    group_keys = [name for name in tallies.columns if name not in METRIC_COLUMNS]
    nonzero_flags = array(*(zeroifnull(name) != 0 for name in METRIC_COLUMNS))
    return sum_metrics(tallies, *group_keys).filter(array_contains(nonzero_flags, True))


DAILY_TOTALS = TotalsTable(
    StoredTable(
        "daily_totals",
        f"review_date date, reviewer_id bigint, {METRIC_SCHEMA}, month date",
        partition_by="month",
        rebalance=True,
        resolve=_net_tallies,
    ),
    lambda: {
        "review_date": to_date("reviewed_at"),
        "month": month_start("reviewed_at"),
    },
)

QUARTERLY_TOTALS = TotalsTable(
    StoredTable(
        "quarterly_totals",
        f"reviewer_id bigint, {METRIC_SCHEMA}, quarter_start date",
        partition_by="quarter_start",
        resolve=_net_tallies,
    ),
    lambda: {"quarter_start": quarter_start("reviewed_at")},
)


def initialize_totals(totals_table: TotalsTable, reviews: DataFrame, path: str) -> None:
    """Write the totals of `reviews` to `path`, unless the store is already initialized."""
    store = TableStore(reviews.sparkSession, path)
    if store.is_new:
        totals_table.start(store, reviews)
        store.commit()


def refresh_daily_totals(reviews: DataFrame, changes: DataFrame, path: str) -> None:
    """Apply `changes` to the daily totals at `path`, initializing them from `reviews` if needed.

    The totals and the record of applied changes are committed atomically, so a refresh is
    idempotent and can be rerun with the same feed or an extended one.
    """
    initialize_totals(DAILY_TOTALS, reviews, path)
    store = TableStore(reviews.sparkSession, path)
    DAILY_TOTALS.apply_changes(store, changes)
    store.commit()


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals per day and reviewer, including reviewers without an account."""
    stored = DAILY_TOTALS.read(TableStore(spark, path))
    return stored.select(
        "review_date",
        "reviewer_id",
        "review_count",
        "scored_count",
        total_risk(),
        "points",
    )


def read_daily_tallies(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily totals as a pre-aggregated substitute for the reviews table.

    Works with any report that only sums reviews over whole days, such as the weekly and
    quarterly contributions, the volunteer ratio and the leaderboard.
    """
    stored = DAILY_TOTALS.read(TableStore(spark, path))
    return stored.select(
        "reviewer_id", col("review_date").alias("reviewed_at"), *METRIC_COLUMNS
    )


def _find_unapplied_states(changes: DataFrame, applied_states: DataFrame) -> DataFrame:
    """Return the states newer than those applied, each with its `previous` state, if any."""
    previous = (
        applied_states.join(changes.select("review_id").distinct(), "review_id", "semi")
        .groupBy("review_id")
        .agg(
            F.max(struct("last_change_id", "is_deleted", *REVIEW_VALUES)).alias(
                "previous"
            )
        )
    )
    is_newer = col("last_change_id") > col("previous.last_change_id")
    joined = latest_changes(changes).join(previous, "review_id", "left")
    return joined.filter(isnull("previous") | is_newer)
