"""Check that every job with a SQL equivalent matches that query, especially on edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hazegrid.cli import discover_jobs
from hazegrid.plans import alignment, ingestion, modelling, network_audit, sql
from tests.comparison import assert_same_rows, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in sql.RELATIONS}
JOBS["training_features"] = lambda spark, data_dir: modelling.training_table(
    spark, data_dir
).drop("fold")


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield futures for the selected jobs, run concurrently as one job on so few rows leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_awkward_tables"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, awkward_dir).toArrow(), JOBS[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_awkward_tables(results, awkward_dir, name):
    expected = run_sql(sql.statement(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "job",
    [alignment.aligned_station_months, network_audit.network_gap],
    ids=lambda job: job.__name__,
)
def test_realistic_tables(spark, medium_dir, job):
    assert_same_rows(
        job(spark, medium_dir).toArrow(),
        run_sql(sql.statement(job.__name__), medium_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.quality_report,
        ingestion.ingest_and_validate,
        network_audit.network_gap,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables(spark, empty_dir, job):
    assert_same_rows(
        job(spark, empty_dir).toArrow(), run_sql(sql.statement(job.__name__), empty_dir)
    )
