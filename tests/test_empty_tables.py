"""Tests that empty input tables produce empty results rather than errors."""

from concurrent.futures import ThreadPoolExecutor

from barloom.jobs import get_all_jobs
from barloom.sources.tables import SCHEMAS
from tests.support import write_tables


def test_every_job_accepts_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))

    def count_rows(job) -> int:
        return len(job(spark, data_dir).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(count_rows, job) for name, job in get_all_jobs().items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome != 0} == {}
