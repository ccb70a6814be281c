"""Compare each job that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from cointide.cli import JOBS
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}

# Approximations, t-tests and randomly initialized models; their invariants are tested in other modules.
JOBS_WITHOUT_SQL = {
    "approx_active_assets",
    "approx_price_quantiles",
    "archived_study",
    "choose_regime_count",
    "market_regimes",
    "pooled_centres",
    "pooled_regimes",
    "predict_price_direction",
    "regime_holdout",
    "regime_stability",
    "regime_summary",
    "report_regime_scatter",
    "sequential_regimes",
    "significant_correlations",
    "unscaled_clusters",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since each spends most of its time waiting on small inputs."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_comparison(name, tables):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), SQL_BY_JOB[name], data_dirs[tables]
        )

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["tables"]): pool.submit(run_comparison, **params)
        for params in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL))
def test_job_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_job_without_sql_accepts_empty_tables(spark, empty_dir, name):
    assert SQL_BY_JOB[name] is None
    assert JOBS[name](spark, empty_dir).collect() == (
        [("all", 0, 0, 0)] if name == "approx_active_assets" else []
    )
