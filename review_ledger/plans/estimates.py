"""Estimation and model jobs. These have no reference SQL, so tests measure their accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_ledger.models import (
    addon_sketches,
    adjusted_risk,
    band_fit,
    forecast,
    lapse,
    unscored_risk,
    unusual_weeks,
)
from review_ledger.operators.periods import run_dates
from review_ledger.plans.defaults import (
    FORECAST_START_DATE,
    HOLDOUT_START_DATE,
    DEFAULT_REPORT_DATE,
)
from review_ledger.sources.files import new_scratch_path
from review_ledger.sources.tables import Source, InputTables


def approx_addons_reviewed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate the distinct add-on count for each report period."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "addon-sketches")
    addon_sketches.store_daily_summaries(tables["reviews"], tables["reviewers"], output)
    return addon_sketches.estimate_addons_reviewed(
        spark, output, run_dates(tables["report_runs"])
    )


def risk_band_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit four risk bands to the observed score distribution."""
    return band_fit.fit_risk_bands(InputTables(spark, source)["reviews"])


def adjusted_average_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each reviewer's average risk, controlling for the add-ons they reviewed."""
    tables = InputTables(spark, source)
    return adjusted_risk.adjusted_average_risk(tables["reviews"], tables["reviewers"])


def unscored_risk_model(
    spark: SparkSession, source: Source, as_of: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict risk for unscored reviews and a holdout set of scored reviews from `as_of` onward."""
    tables = InputTables(spark, source)
    return unscored_risk.estimate_unscored_risk(
        tables["reviews"], tables["addons"], as_of
    )


def volunteer_lapse_model(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Predict which active volunteers will churn (no reviews in the next four weeks)."""
    tables = InputTables(spark, source)
    return lapse.predict_lapses(tables["reviews"], tables["reviewers"], as_of)


def review_volume_forecast(
    spark: SparkSession, source: Source, as_of: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast four weeks of daily staff and volunteer review volume, alongside actuals."""
    tables = InputTables(spark, source)
    return forecast.forecast_review_volume(
        tables["reviews"], tables["reviewers"], as_of
    )


def unusual_reviewer_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Flag weeks with anomalous volume, points or risk against reviewer and peer baselines."""
    tables = InputTables(spark, source)
    return unusual_weeks.unusual_reviewer_weeks(tables["reviews"], tables["reviewers"])
