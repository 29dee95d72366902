"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from loadloom.cli import get_jobs
from loadloom.operators.hot_keys import HOT_KEY_ROWS_SETTING
from loadloom.sources.tables import SCHEMAS
from tests.odd_tables import SCORECARDS, write_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables


def get_reference_sql(job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


CASES = {
    name: (job, get_reference_sql(job))
    for name, job in get_jobs().items()
    if get_reference_sql(job)
}


def start_all_jobs(spark, data_dir):
    """Submit all jobs and yield a function that checks a job against its reference SQL.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda job: job(spark, str(data_dir)).toArrow(), job)
        for name, (job, _) in CASES.items()
    }

    def verify_and_count_rows(name: str) -> int:
        expected = run_sql(CASES[name][1], data_dir)
        assert_same_rows(futures[name].result(), expected)
        return expected.num_rows

    yield verify_and_count_rows
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_realistic_tables(spark, data_root):
    yield from start_all_jobs(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def on_odd_tables(spark, tmp_path_factory):
    hot_key_spark = spark.newSession()
    hot_key_spark.conf.set(HOT_KEY_ROWS_SETTING, "25")
    assert hot_key_spark.conf.get("spark.sql.session.timeZone") != "UTC"
    yield from start_all_jobs(
        hot_key_spark, write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, []) | {"scorecards": SCORECARDS}
    yield from start_all_jobs(
        spark, write_tables(tmp_path_factory.mktemp("empty"), **tables)
    )


@pytest.mark.parametrize("name", CASES)
def test_realistic_tables(on_realistic_tables, name):
    assert on_realistic_tables(name) > 0


@pytest.mark.parametrize("name", CASES)
def test_edge_case_tables_with_hot_key_slicing(on_odd_tables, name):
    assert on_odd_tables(name) > 0


@pytest.mark.parametrize("name", [name for name in CASES if name != "model_comparison"])
def test_empty_tables(on_empty_tables, name):
    on_empty_tables(name)
