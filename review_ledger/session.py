"""SparkSession setup for the CLI. The jobs themselves work with any session."""

from pyspark.sql import SparkSession


def get_session() -> SparkSession:
    """Get or create a session, leaving master, memory and parallelism to `spark-submit`."""
    return (
        SparkSession.builder.appName("review-ledger")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
