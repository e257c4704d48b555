"""Streaming recommendations for incoming suggestion requests."""

from pyspark.sql import DataFrame, SparkSession

from trug.concurrency import run_concurrently
from trug.operators import seeds
from trug.operators.catalogue import (
    build_recommendation_lists,
    explode_recommendations,
    build_label_lookup,
)
from trug.operators.rules import RuleIndex
from trug.operators.versions import build_key_range_predicate
from trug.plans.inputs import BoxHistory, rules_from_lines
from trug.registry import job
from trug.settings import BROAD_RULES, Thresholds
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource
from trug.streaming.history import deduplicate_across_batches
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream


@job
def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = BROAD_RULES,
    retrain: bool = False,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Generate recommendations once per request from precomputed shop-wide association rules.

    The first run, or any run with ``retrain``, writes ``rules`` and per-customer ``seeds``.
    Each micro-batch then appends to ``answers`` and records its request IDs in
    ``seen_requests`` to deduplicate redeliveries.
    """
    shop = ShopDataSource(spark, data_dir)
    outputs = Outputs.of_job(spark, "stream_request_answers", out_dir)
    if retrain or "rules" not in outputs:
        _train_models(outputs, shop, thresholds)
    rule_index, label_lookup = run_concurrently(
        spark,
        lambda: RuleIndex(outputs.read("rules")),
        lambda: materialize(build_label_lookup(shop.catalogue, shop.replacements)),
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_requests = deduplicate_across_batches(
            commit, "seen_requests", batch.distinct(), ["request_id"]
        )
        customer_seeds = commit.read("seeds").filter(
            build_key_range_predicate(new_requests, "customer")
        )
        request_seeds = seeds.build_request_seeds(
            new_requests, customer_seeds, shop.catalogue
        )
        commit.append(
            "answers",
            build_recommendation_lists(
                seeds.suggestions(request_seeds, rule_index), label_lookup
            ),
        )

    request_stream = shop.stream("suggestion_request", pace.files_per_batch).drop(
        "requested_at"
    )
    run_stream(request_stream, outputs, process_batch, pace)
    return explode_recommendations(outputs.read("answers"))


def _train_models(
    outputs: Outputs, shop: ShopDataSource, thresholds: Thresholds
) -> None:
    history = BoxHistory(shop)
    with outputs.commit() as commit:
        run_concurrently(
            shop.spark,
            lambda: commit.replace(
                "rules", rules_from_lines(history.labelled(), thresholds)
            ),
            lambda: commit.replace(
                "seeds", history.seeds(shop.boxes).orderBy("customer")
            ),
        )
