"""Jobs that apply association rules to baskets, open carts and purchase histories."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from trug.concurrency import run_concurrently
from trug.operators import baskets, lines
from trug.operators.rules import (
    recommend_top_items,
    mine_rules,
    predict,
    prediction_order,
)
from trug.plans.inputs import (
    BoxHistory,
    get_labelled_lines,
    build_large_baskets,
    rules_from_lines,
)
from trug.plans.reports import prediction_report
from trug.registry import job
from trug.settings import BROAD_RULES, STRONG_RULES, Thresholds
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import ShopDataSource


@job
@scratch_scope()
def basket_suggestions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = STRONG_RULES,
) -> DataFrame:
    """Mine one rule set from all large purchase baskets and predict additional labels for each.

    Writes ``suggestions``, sorted by ascending basket size, and ``skipped_lines``.
    """
    history = BoxHistory(ShopDataSource(spark, data_dir))
    with Outputs.of_job(spark, "basket_suggestions", out_dir).commit() as commit:
        large_baskets, _ = run_concurrently(
            spark,
            lambda: build_large_baskets(history.labelled(), thresholds.size_limit),
            lambda: commit.replace("skipped_lines", history.skipped()),
        )
        predictions = predict(
            large_baskets, mine_rules(large_baskets, thresholds), ["purchase"]
        )
        sorted_predictions = predictions.orderBy(*prediction_order(), "purchase")
        return prediction_report(commit.replace("suggestions", sorted_predictions))


@job
@scratch_scope()
def apply_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
    model_dir: str | None = None,
    rows: Iterable[tuple[int, Sequence[str] | None]] | None = None,
) -> DataFrame:
    """Score the draft baskets, or caller-supplied ``(id, labels)`` rows, with saved rules.

    Loads ``rules`` from ``model_dir`` if it is set; otherwise mines and writes them first.
    Writes ``predictions``, sorted by ascending basket size.
    """
    shop = ShopDataSource(spark, data_dir)
    outputs = Outputs.of_job(spark, "apply_rules", out_dir)
    if model_dir is None:
        rules = outputs.publish(
            "rules", rules_from_lines(get_labelled_lines(shop), thresholds)
        )
    else:
        rules = Outputs(spark, model_dir).read("rules")
    drafts = (
        baskets.from_drafts(shop.drafts)
        if rows is None
        else baskets.from_rows(spark, rows)
    )
    sorted_predictions = predict(drafts, rules, ["basket_id"]).orderBy(
        *prediction_order(), "basket_id"
    )
    return prediction_report(outputs.publish("predictions", sorted_predictions))


@job
def open_cart_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 3,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Recommend the highest-confidence additional labels for each unpurchased box."""
    shop = ShopDataSource(spark, data_dir)
    box_items = baskets.build_baskets(
        lines.labelled(shop.lines, shop.catalogue), ["cart_box"]
    )
    boxes = materialize(
        lines.with_box(box_items, shop.boxes).select("box_id", "purchase", "items")
    )
    purchased_lines = lines.keep_purchased(boxes).withColumn("label", explode("items"))
    open_boxes = boxes.filter(col("purchase").isNull())
    return recommend_top_items(
        open_boxes, rules_from_lines(purchased_lines, thresholds), ["box_id"], places
    )


@job
@scratch_scope()
def top_suggestions_per_customer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    places: int = 5,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Precompute the top labels each list member has not yet bought, using that list's rules.

    Writes ``suggestions``.
    """
    shop = ShopDataSource(spark, data_dir)
    group_cols = ["list_name"]
    history = BoxHistory(shop)
    customer_baskets = baskets.build_baskets(history.labelled(), ["customer"])
    member_lines = history.labelled(shop.customer_lists)
    rules, member_baskets = run_concurrently(
        spark,
        lambda: rules_from_lines(
            member_lines, thresholds, group_cols, skip_redundant=True
        ),
        lambda: materialize(
            lines.join_memberships(customer_baskets, shop.customer_lists)
        ),
    )
    top_suggestions = recommend_top_items(
        member_baskets, rules, [*group_cols, "customer"], places, group_cols
    )
    outputs = Outputs.of_job(spark, "top_suggestions_per_customer", out_dir)
    return outputs.publish("suggestions", top_suggestions)
