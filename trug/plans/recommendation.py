"""End-to-end jobs that recommend varieties and their replacements from purchase history."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trug.concurrency import run_concurrently
from trug.operators import lines, seeds
from trug.operators.catalogue import (
    build_recommendation_lists,
    explode_recommendations,
    build_label_lookup,
)
from trug.operators.profiles import Profiles, build_product_sets
from trug.operators.rules import MEASURES, RuleIndex
from trug.plans.inputs import BoxHistory, get_labelled_lines, rules_from_lines
from trug.plans.reports import rule_report
from trug.plans.segmentation import write_segments
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    BROAD_RULES,
    PROFILE_CUTOFF,
    SEED_LINES,
    SEGMENT_COUNT,
    Thresholds,
)
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize, scratch_scope
from trug.sources.tables import ShopDataSource, create_local_dataframe

ANSWER_SCHEMA = "request_id BIGINT, variety_id STRING, kind STRING"


@dataclass(frozen=True)
class Request:
    """A recommendation request for a customer or, if unset, comma-separated variety keys."""

    customer: int | None = None
    varieties: str | None = None


@job
@scratch_scope()
def suggestion_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    request: Request | None = None,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    thresholds: Thresholds = BROAD_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Segment customers, mine rules per segment, and recommend varieties for each request.

    Processes ``request`` if given, otherwise the whole request table, and returns early if there
    are no valid requests. Each request is scored against the rules of all segments. If
    ``model_dir`` is set, loads the rules saved there instead of retraining.

    Writes ``answers``. Training runs also write ``segments``, ``candidates``, ``rules`` and
    ``skipped_lines``.
    """
    shop = ShopDataSource(spark, data_dir)
    requests = _get_requests(shop, request).dropna(
        "all", subset=["customer", "varieties"]
    )
    if requests.isEmpty():
        return create_local_dataframe(spark, [], ANSWER_SCHEMA)

    with Outputs.of_job(spark, "suggestion_job", out_dir).commit() as commit:
        if model_dir is not None:
            return _recommend_from_model(commit, shop, requests, model_dir, "rules")
        history = BoxHistory(shop)
        get_rules = partial(_train, commit, history, cutoff, segment_count, thresholds)
        get_seeds = partial(_build_request_seeds, shop, history, requests)
        return _write_recommendations(
            commit, shop, get_seeds, get_rules, skipped_lines=history.skipped
        )


@job
@scratch_scope()
def train_segment_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    thresholds: Thresholds = BROAD_RULES,
) -> DataFrame:
    """Fit customer segments and mine rules per segment for scoring later requests.

    Writes ``segments``, ``candidates`` and ``rules`` in one commit, so that readers never see
    segments and rules from different runs.
    """
    history = BoxHistory(ShopDataSource(spark, data_dir))
    with Outputs.of_job(spark, "train_segment_rules", out_dir).commit() as commit:
        rules = _train(commit, history, cutoff, segment_count, thresholds)
    return rule_report(rules, ["segment"], ["baskets", *MEASURES])


@job
@scratch_scope()
def recommend_for_customer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    customer: int | None = None,
    thresholds: Thresholds = BROAD_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Score one ``customer``, or all customer requests, with rules mined per customer list.

    Writes ``answers``, ``skipped_lines`` and ``short_rules`` (rules short enough to match a
    customer seed). If ``model_dir`` is set, skips mining and loads ``short_rules`` from it,
    falling back to ``rules``.
    """
    shop = ShopDataSource(spark, data_dir)
    request = None if customer is None else Request(customer=customer)
    requests = _get_requests(shop, request).dropna(subset="customer")
    with Outputs.of_job(spark, "recommend_for_customer", out_dir).commit() as commit:
        if model_dir is not None:
            rules_table = (
                "short_rules" if "short_rules" in Outputs(spark, model_dir) else "rules"
            )
            return _recommend_from_model(commit, shop, requests, model_dir, rules_table)
        history = BoxHistory(shop)

        def mine_and_write_rules() -> DataFrame:
            member_lines = history.labelled(shop.customer_lists)
            rules = rules_from_lines(
                member_lines,
                thresholds,
                ["list_name"],
                max_antecedent=SEED_LINES,
                skip_redundant=True,
            )
            return commit.replace("short_rules", rules)

        get_seeds = partial(_build_request_seeds, shop, history, requests)
        return _write_recommendations(
            commit, shop, get_seeds, mine_and_write_rules, skipped_lines=history.skipped
        )


@job
@scratch_scope()
def recommend_for_varieties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    varieties: str | None = None,
    thresholds: Thresholds = BROAD_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the given ``varieties``, or all variety requests, with rules mined per customer list.

    Writes ``answers``, ``skipped_keys``, ``skipped_lines`` and ``rules``, which may omit redundant
    rules. If ``model_dir`` is set, loads ``rules`` from it without reading any order lines.
    """
    shop = ShopDataSource(spark, data_dir)
    request = None if varieties is None else Request(varieties=varieties)
    requests = seeds.get_variety_requests(_get_requests(shop, request))
    get_seeds = partial(seeds.variety_seeds, requests, shop.catalogue)
    unresolved_keys = seeds.resolve_variety_keys(requests, shop.catalogue).filter(
        col("label").isNull()
    )
    report_builders = {"skipped_keys": partial(unresolved_keys.drop, "label")}
    with Outputs.of_job(spark, "recommend_for_varieties", out_dir).commit() as commit:
        if model_dir is not None:
            load_rules = partial(Outputs(spark, model_dir).read, "rules")
            return _write_recommendations(
                commit, shop, get_seeds, load_rules, **report_builders
            )
        history = BoxHistory(shop)

        def mine_and_write_rules() -> DataFrame:
            member_lines = history.labelled(shop.customer_lists)
            rules = rules_from_lines(
                member_lines, thresholds, ["list_name"], skip_redundant=True
            )
            return commit.replace("rules", rules)

        report_builders["skipped_lines"] = history.skipped
        return _write_recommendations(
            commit, shop, get_seeds, mine_and_write_rules, **report_builders
        )


def _get_requests(shop: ShopDataSource, request: Request | None) -> DataFrame:
    """Return ``request`` as a single row with ID 0, or the request table if it is None."""
    if request is None:
        return shop.requests
    row = (0, request.customer, request.varieties)
    return create_local_dataframe(
        shop.spark, [row], "request_id BIGINT, customer BIGINT, varieties STRING"
    )


def _build_request_seeds(
    shop: ShopDataSource, history: BoxHistory, requests: DataFrame
) -> DataFrame:
    return seeds.build_request_seeds(requests, history.seeds(requests), shop.catalogue)


def _recommend_from_model(
    commit: Commit,
    shop: ShopDataSource,
    requests: DataFrame,
    model_dir: str,
    rules_table: str,
) -> DataFrame:
    """Generate recommendations from saved rules, joining only the requested customers' lines."""

    def get_seeds() -> DataFrame:
        # Materializing gives Spark size statistics, so it can broadcast a small set of boxes.
        boxes = materialize(lines.filter_isin(shop.boxes, "customer", requests))
        customer_seeds = materialize(
            seeds.customer_seeds(get_labelled_lines(shop, boxes))
        )
        return seeds.build_request_seeds(requests, customer_seeds, shop.catalogue)

    return _write_recommendations(
        commit,
        shop,
        get_seeds,
        partial(Outputs(shop.spark, model_dir).read, rules_table),
    )


def _train(
    commit: Commit,
    history: BoxHistory,
    cutoff: int,
    segment_count: int,
    thresholds: Thresholds,
) -> DataFrame:
    """Train and write segments and their rules. The cutoff applies to profiles, not baskets."""
    profiles = Profiles.of(
        build_product_sets(history.grouped(), cutoff), PROFILE_SIZE_THRESHOLD
    )
    segments = write_segments(commit, profiles, segment_count).select(
        "customer", "segment"
    )
    rules = rules_from_lines(history.labelled(segments), thresholds, ["segment"])
    return commit.replace("rules", rules, partition_by=["segment"])


def _write_recommendations(
    commit: Commit,
    shop: ShopDataSource,
    get_seeds: Callable[[], DataFrame],
    get_rules: Callable[[], DataFrame],
    **report_builders: Callable[[], DataFrame],
) -> DataFrame:
    """Apply the rules to the seeds and write ``answers``, plus one table per named report.

    Inputs are callables so that seeds and reports can be computed concurrently with rule mining.
    """

    def write_report(name: str) -> None:
        commit.replace(name, report_builders[name]())

    rule_index, request_seeds, label_lookup, *_ = run_concurrently(
        shop.spark,
        lambda: RuleIndex(get_rules()),
        get_seeds,
        lambda: materialize(build_label_lookup(shop.catalogue, shop.replacements)),
        *[partial(write_report, name) for name in report_builders],
    )
    recommendations = build_recommendation_lists(
        seeds.suggestions(request_seeds, rule_index), label_lookup
    )
    return explode_recommendations(commit.replace("answers", recommendations))
