"""Test that every job with reference SQL returns the same result as that query in DuckDB."""

import importlib
import importlib.util
from functools import partial

import pytest

from quayside.cli import find_jobs
from quayside.operators import joins
from tests.helpers import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job",
    [job for job in find_jobs().values() if _get_reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, folder, job):
    assert_matches_sql(job(spark, folder), folder, _get_reference_sql(job))


@pytest.mark.parametrize(
    "name",
    [
        "customer_fraud_exposure",
        "fraud_rate_by_segment",
        "product_variant_families",
        "stream_fraud_alerts",
        "title_corrections",
        "title_table_upsert",
        "transactions_with_flags",
    ],
)
def test_job_matches_reference_sql_when_all_duplicate_keys_are_salted(
    spark, awkward, fixed_partitions, monkeypatch, name
):
    monkeypatch.setattr(joins, "hot_keys", partial(joins.hot_keys, rows_per_slice=1))
    job = find_jobs()[name]
    assert_matches_sql(job(spark, awkward), awkward, _get_reference_sql(job))
