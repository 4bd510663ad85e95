"""Run every job end to end and compare the result with its reference SQL, where available."""

import inspect

import pytest

from review_ledger.plans.catalog import JOBS
from review_ledger.sources.files import materialize
from tests.event_log import observed
from tests.support import NO_BROADCAST, assert_matches_sql, settings

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# These jobs are only smoke-tested here. Their results are checked in the estimate, prediction
# and HTML tests. Every other job must define a `NAME_SQL` constant in its module.
WITHOUT_SQL = {
    "adjusted_average_risk",
    "approx_addons_reviewed",
    "approx_risk_cutoffs",
    "mail_report",
    "review_volume_forecast",
    "risk_band_fit",
    "unscored_risk_model",
    "unusual_reviewer_weeks",
    "volunteer_lapse_model",
}


def check_job(spark, job_name, data_dir):
    job = JOBS[job_name]
    with observed(spark) as metrics:
        result_df = job(spark, data_dir)
        if job_name in WITHOUT_SQL:
            result_df.toArrow()
        else:
            reference_sql = getattr(inspect.getmodule(job), f"{job_name.upper()}_SQL")
            assert_matches_sql(result_df, reference_sql, data_dir)
    assert metrics.plans
    assert not [operator for operator in SLOW_OPERATORS if operator in metrics.plans]


@pytest.mark.parametrize("name", JOBS)
def test_job_on_sample_tables(spark, sample_dir, name):
    check_job(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_tables_without_broadcast_joins(spark, awkward_dir, name):
    with settings(spark, NO_BROADCAST):
        check_job(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    check_job(spark, name, empty_dir)


def test_observed_captures_plans_of_intermediate_writes(spark):
    with observed(spark) as metrics:
        materialize(
            spark.range(2).crossJoin(spark.range(3).toDF("other")), "pairs"
        ).count()
    assert any(operator in metrics.plans for operator in SLOW_OPERATORS)
    assert metrics.rows_written == 6
