"""Tests for segment-based jobs, against reference SQL that uses saved segments as customer lists."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.shops import write_shop
from tests.sql import assert_matches, assert_same_rows, connect, rows
from trug.plans import evaluation, recommendation, segmentation
from trug.plans.inputs_sql import (
    LABELLED_LINES,
    LIST_RULES,
    MEMBERS,
    baskets,
    rule_mining_ctes,
)
from trug.plans.orders_sql import LIST_BASKETS_SQL, REJECTED_RECORDS_SQL
from trug.plans.recommendation import Request, suggestion_job, train_segment_rules
from trug.plans.recommendation_sql import BY_CUSTOMER, BY_VARIETIES, answers
from trug.plans.steps.customers import segment_baskets
from trug.settings import RECENT_CUTOFF, Thresholds
from trug.sources.outputs import Outputs

SEGMENT_RULES_SQL = f"""
WITH RECURSIVE {LIST_RULES}
SELECT grp AS segment, array_to_string(antecedent, '|') AS antecedent, consequent,
    total AS baskets, freq, support, confidence, lift
FROM rules"""


def connect_with_segments_as_lists(data_dir: str, segments_df: DataFrame):
    conn = connect(data_dir)
    values_sql = ", ".join(map(str, rows(segments_df.select("segment", "customer"))))
    conn.sql(
        f"CREATE OR REPLACE VIEW customer_list AS FROM (VALUES {values_sql}) v(list_name, customer)"
    )
    return conn


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_suggestions_match_reference_sql_for_saved_segments(spark, shop, out_dir):
    result = suggestion_job(spark, shop, out_dir)
    outputs = Outputs(spark, out_dir)
    conn = connect_with_segments_as_lists(shop, outputs.read("segments"))
    reference_sql = answers(LIST_RULES, f"{BY_CUSTOMER} UNION ALL {BY_VARIETIES}")
    assert assert_matches(result, conn.sql(reference_sql)) > 0
    assert_matches(outputs.read("skipped_lines"), conn.sql(REJECTED_RECORDS_SQL))


def test_rules_match_reference_sql_for_saved_segments(spark, shop, out_dir):
    result = train_segment_rules(spark, shop, out_dir)
    segments_df = Outputs(spark, out_dir).read("segments")
    conn = connect_with_segments_as_lists(shop, segments_df)
    assert assert_matches(result, conn.sql(SEGMENT_RULES_SQL)) > 0
    assert rows(segments_df) == rows(segmentation.segment_customers(spark, shop))
    assert_same_rows(
        segment_baskets(spark, shop).collect(), conn.sql(LIST_BASKETS_SQL).fetchall()
    )


def test_single_request_from_saved_model_matches_batch_result(
    spark, odd_shop, odd_tables, out_dir
):
    batch_df = suggestion_job(spark, odd_shop, out_dir)
    answered_ids = {row.request_id for row in batch_df.collect()}
    requests_by_type = {
        (customer is None, varieties is None): (
            request_id,
            Request(customer, varieties),
        )
        for request_id, customer, varieties, _ in odd_tables["suggestion_request"]
        if request_id in answered_ids
    }
    assert len(requests_by_type) == 3
    for request_id, request in requests_by_type.values():
        actual_df = suggestion_job(spark, odd_shop, request=request, model_dir=out_dir)
        expected_df = batch_df.filter(col("request_id") == request_id)
        assert rows(actual_df.drop("request_id")) == rows(
            expected_df.drop("request_id")
        )


def test_empty_request_performs_no_io(spark, tmp_path, out_dir):
    result = suggestion_job(
        spark, str(tmp_path / "missing"), out_dir, request=Request()
    )
    assert (result.columns, result.collect()) == (
        ["request_id", "variety_id", "kind"],
        [],
    )
    assert not Path(out_dir).exists()


def test_segment_without_baskets_has_no_rules(spark, example_shop, out_dir):
    largest_basket_only = Thresholds(size_limit=3, min_support=0.5, min_confidence=0.5)
    rules_df = train_segment_rules(
        spark, example_shop, out_dir, cutoff=0, thresholds=largest_basket_only
    )
    assert {(row.segment, row.baskets) for row in rules_df.collect()} == {(0, 1)}
    exclude_all_baskets = Thresholds(size_limit=9, min_support=0.5, min_confidence=0.5)
    result = suggestion_job(
        spark,
        example_shop,
        request=Request(1),
        cutoff=0,
        thresholds=exclude_all_baskets,
    )
    assert result.collect() == []


def test_segments_and_rules_are_overwritten_atomically(
    spark, odd_shop, out_dir, monkeypatch
):
    def read_segment_ids(table: str) -> set[int]:
        return {row.segment for row in Outputs(spark, out_dir).read(table).collect()}

    def raise_interrupted(*_):
        raise InterruptedError

    train_segment_rules(spark, odd_shop, out_dir, segment_count=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recommendation, "rules_from_lines", raise_interrupted)
        train_segment_rules(spark, odd_shop, out_dir, segment_count=1)
    assert read_segment_ids("segments") == read_segment_ids("rules") == {0, 1}
    train_segment_rules(spark, odd_shop, out_dir, segment_count=1)
    assert read_segment_ids("segments") == read_segment_ids("rules") == {0}


def test_backtest_matches_reference_sql_without_data_leakage(
    spark, odd_shop, odd_tables, tmp_path
):
    train_boxes = [
        box for box in odd_tables["cart_box"] if (box[3] or 0) <= RECENT_CUTOFF
    ]
    train_shop = write_shop(tmp_path, {**odd_tables, "cart_box": train_boxes})
    conn = connect_with_segments_as_lists(
        odd_shop, segmentation.segment_customers(spark, train_shop)
    )
    segmented_sql = (
        "SELECT list_name, purchase, label FROM purchased JOIN members USING (customer)"
    )
    train_sql = f"""
        {segmented_sql} WHERE charge_date <= {RECENT_CUTOFF} UNION ALL
        SELECT -1, purchase, label FROM purchased WHERE charge_date <= {RECENT_CUTOFF}"""
    holdout_cte = baskets(
        f"{segmented_sql} WHERE charge_date > {RECENT_CUTOFF}", 4, "tests"
    )
    join_conditions = {
        "shop_wide": "r.grp = -1",
        "own_segment": "r.grp = t.grp",
        "all_segments": "r.grp >= 0",
    }

    result = evaluation.segmented_model_backtest(spark, odd_shop).collect()
    overall_metrics = {row.strategy: row for row in result if row.scope == "all"}
    for strategy, condition in join_conditions.items():
        (expected,) = conn.sql(f"""
            WITH RECURSIVE {LABELLED_LINES}, {MEMBERS}, {rule_mining_ctes(train_sql)}, {holdout_cte}
            SELECT (SELECT count(*) FROM tests), (SELECT sum(len(items)) FROM tests),
                count(*), count_if(list_contains(items, consequent))
            FROM (
                SELECT DISTINCT t.*, consequent
                FROM tests t JOIN rules r ON {condition} AND list_has_all(items, antecedent)
            )""").fetchall()
        metrics = overall_metrics[strategy]
        assert (
            metrics.baskets,
            metrics.held,
            metrics.predicted,
            metrics.hits,
        ) == expected
        assert metrics.f1_gain == pytest.approx(
            metrics.f1 - overall_metrics["shop_wide"].f1
        )
        assert (
            sum(row.hits for row in result if row.strategy == strategy)
            == 2 * metrics.hits
            > 0
        )
