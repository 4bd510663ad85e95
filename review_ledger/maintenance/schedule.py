"""Scheduled job that syncs a store up to a report date and publishes the report from it.

The store keeps every version of every review, partitioned by review month. When a change
supersedes a version, a retraction is written to that version's month. Review writes are therefore
append-only, and a report scans only the months it covers.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from review_ledger.functions.dates import timestamp_ntz_literal
from review_ledger.maintenance import accounts, history, states
from review_ledger.maintenance.publishing import publish_reports
from review_ledger.reports.documents import DEFAULT_OPTIONS, ReportOptions
from review_ledger.sources.documents import list_published_dates
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import (
    REVIEW_VALUES_SCHEMA,
    InputTables,
    validate_unique_key,
)

_VERSIONS_TABLE = StoredTable(
    "review_versions",
    f"review_id bigint, {REVIEW_VALUES_SCHEMA}, last_change_id bigint, review_month string",
    partition_by="review_month",
    rebalance=True,
)
_RETRACTED_VERSIONS_TABLE = StoredTable(
    "retracted_versions",
    "review_id bigint, last_change_id bigint, review_month string",
    partition_by="review_month",
    rebalance=True,
)


def run_scheduled(
    tables: InputTables,
    path: str,
    as_of: date,
    output_path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> None:
    """Sync the store at `path` up to the start of `as_of`, then publish that date's report.

    An interrupted run is safe to retry. Once the watermark has passed a date, its report is not
    regenerated, because the store then contains data that was unavailable on that date.
    """
    spark = tables.spark
    cutoff = datetime.combine(as_of, time.min)
    store = TableStore(spark, path)
    if history.loaded_until(store) > cutoff:
        if as_of in list_published_dates(spark, output_path):
            return
        raise ValueError(
            f"{path} has been loaded beyond {as_of}, so that report cannot be made"
        )
    _sync_store(store, tables, cutoff)
    reviewers = accounts.read_stored_reviewers(spark, path)
    publish_reports(
        read_current_reviews(spark, path), reviewers, as_of, output_path, options
    )


def read_current_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the current reviews as of the last run, each with its `review_month`."""
    store = TableStore(spark, path)
    # A struct makes the join key null-safe: `last_change_id` is null for unchanged reviews.
    versions, retracted = (
        store.read(table).withColumn("version", struct("last_change_id"))
        for table in (_VERSIONS_TABLE, _RETRACTED_VERSIONS_TABLE)
    )
    current = versions.join(retracted, ["review_id", "review_month", "version"], "anti")
    return current.select(*_VERSIONS_TABLE.columns)


def _sync_store(store: TableStore, tables: InputTables, cutoff: datetime) -> None:
    """Apply all new reviews and changes before `cutoff` in a single commit.

    Changes can arrive long after their `changed_at`, so the change feeds are compared with the
    stored states instead of being read from a watermark.
    """
    before_cutoff = col("changed_at") < timestamp_ntz_literal(cutoff)
    incoming_states = states.changed(tables["review_changes"].filter(before_cutoff))
    if (
        new_reviews := history.get_incremental_reviews(store, tables["reviews"], cutoff)
    ) is not None:
        incoming_states = incoming_states.union(states.unchanged(new_reviews))

    validate_unique_key(tables["reviewers"], "reviewer_id", "reviewers")
    with states.advancing(store, incoming_states) as new_states:
        superseded_states = new_states.select("review_id", "previous.*")
        for table, df in (
            (_VERSIONS_TABLE, new_states),
            (_RETRACTED_VERSIONS_TABLE, superseded_states),
        ):
            non_deleted = df.filter(~col("is_deleted"))
            store.append(
                table, non_deleted.withColumn("review_month", history.review_month())
            )
            store.compact(table)
    accounts.apply_reviewer_changes(
        store, tables["reviewers"], tables["reviewer_changes"].filter(before_cutoff)
    )
    store.commit()
