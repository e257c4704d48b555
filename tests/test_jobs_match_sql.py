"""Every job with a reference SQL query matches it on the sample, edge-case and empty datasets."""

from functools import partial

import pytest

from tests.sql import assert_matches, connect, load_sql_statements
from trug.concurrency import run_concurrently
from trug.registry import all_jobs

JOBS = all_jobs()
STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(
    spark, subtests, name, sample_shop, odd_shop, empty_shop
):
    shops = {"sample": sample_shop, "odd": odd_shop, "empty": empty_shop}
    results = run_concurrently(
        spark, *[partial(JOBS[name], spark, shop) for shop in shops.values()]
    )
    for (shop_name, shop), result in zip(shops.items(), results):
        with subtests.test(shop=shop_name):
            row_count = assert_matches(result, connect(shop).sql(STATEMENTS[name]))
            assert row_count > 0 or shop_name == "empty"


@pytest.mark.parametrize("name", [name for name in JOBS if name not in STATEMENTS])
def test_ml_and_approximate_jobs_return_no_rows_for_empty_input(
    spark, empty_shop, name
):
    assert JOBS[name](spark, empty_shop).collect() == []
