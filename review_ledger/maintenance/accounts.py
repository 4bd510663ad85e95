"""Upsert the reviewer change log into the stored reviewers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import SCHEMAS

_ACCOUNTS_TABLE = StoredTable(
    "reviewers",
    f"{SCHEMAS['reviewers']}, outcome string, changed_at timestamp_ntz, change_id bigint",
)


def upsert_reviewers(
    reviewers: DataFrame, reviewer_changes: DataFrame, path: str
) -> None:
    """Upsert `reviewer_changes` into the table at `path`, seeding a new table from `reviewers`.

    The latest change wins, ordered by `changed_at` and then `change_id`. Both are stored, so a
    late-arriving older change has no effect. Reviewers are never deleted.
    """
    store = TableStore(reviewers.sparkSession, path)
    apply_reviewer_changes(store, reviewers, reviewer_changes)
    store.commit()


def apply_reviewer_changes(
    store: TableStore, reviewers: DataFrame, reviewer_changes: DataFrame
) -> None:
    """Stage the upsert for the caller to commit, seeding missing accounts from `reviewers`."""
    null_change_columns = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("bigint"),
    }
    stored = store.read(_ACCOUNTS_TABLE).drop("outcome")
    new_accounts = reviewers.join(stored, "reviewer_id", "anti").withColumns(
        null_change_columns
    )
    accounts = stored.union(new_accounts.select(*stored.columns))

    # Versions are ordered by the first two struct fields, with nulls sorting first.
    version = struct(
        "changed_at", "change_id", struct("name", "is_staff").alias("account")
    )
    current_versions = accounts.select("reviewer_id", version.alias("before"))
    latest_changes = reviewer_changes.groupBy("reviewer_id").agg(
        F.max(version).alias("latest")
    )
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("after.account") == col("before.account"), "unchanged")
        .otherwise("updated")
    )
    updated = (
        current_versions.join(latest_changes, "reviewer_id", "full")
        .withColumn("after", greatest("before", "latest"))
        .withColumn("outcome", outcome)
        .select(
            "reviewer_id",
            "after.account.*",
            "outcome",
            "after.changed_at",
            "after.change_id",
        )
    )
    store.replace(_ACCOUNTS_TABLE, updated)


def read_stored_reviewers(spark: SparkSession, path: str) -> DataFrame:
    """Read the accounts with the `outcome` of the last upsert: inserted, updated or unchanged."""
    return TableStore(spark, path).read(_ACCOUNTS_TABLE).drop("changed_at", "change_id")
