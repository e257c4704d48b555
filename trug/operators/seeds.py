"""Building seeds (the input labels for a request's suggestions) and applying rules to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, explode, lit, posexplode, when

from trug.functions.sets import sorted_set, subsets
from trug.functions.text import split_keys
from trug.operators.baskets import build_baskets
from trug.operators.catalogue import get_variety_labels
from trug.operators.ranking import top_k_distinct
from trug.operators.rules import RuleIndex
from trug.settings import SEED_LINES


def latest_lines(lines: DataFrame, limit: int = SEED_LINES) -> DataFrame:
    """Return each customer's latest distinct labelled lines, with their rank in ``place``.

    Lines with a null charge date rank last.
    """
    customer_lines = lines.dropna(subset="customer").select(
        "customer", "charge_date", "item_id", "label"
    )
    return top_k_distinct(
        customer_lines, ["customer"], [desc_nulls_last("charge_date"), "item_id"], limit
    )


def customer_seeds(lines: DataFrame, limit: int = SEED_LINES) -> DataFrame:
    """Aggregate the distinct labels of each customer's latest lines into ``items``."""
    return build_baskets(latest_lines(lines, limit), ["customer"])


def get_customer_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests with a customer, which takes precedence over any varieties."""
    customer_requests = requests.filter(col("customer").isNotNull())
    return customer_requests.select("request_id", "customer").distinct()


def get_variety_requests(requests: DataFrame) -> DataFrame:
    """Return the requests without a customer, which are seeded from their varieties."""
    return requests.filter(col("customer").isNull())


def parse_key_sets(requests: DataFrame) -> DataFrame:
    """Deduplicate requests that have varieties and parse the varieties into distinct ``keys``."""
    variety_requests = requests.filter(col("varieties").isNotNull()).select(
        "request_id", "varieties"
    )
    return variety_requests.distinct().select(
        "request_id", split_keys("varieties").alias("keys")
    )


def requested_keys(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct requested ``variety_id``."""
    return parse_key_sets(requests).select(
        "request_id", explode("keys").alias("variety_id")
    )


def resolve_variety_keys(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Look up each requested key's catalogue ``label``, setting ``reason`` if it has none."""
    variety_labels = get_variety_labels(catalogue).select(
        col("variety_id").cast("string"), "label", lit(True).alias("known")
    )
    reason = when(col("known").isNull(), "unknown").when(
        col("label").isNull(), "unlabelled"
    )
    joined_df = requested_keys(requests).join(variety_labels, "variety_id", "left")
    return joined_df.select("request_id", "variety_id", "label", reason.alias("reason"))


def variety_seeds(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the distinct labels of each request's varieties into ``items``."""
    return build_baskets(resolve_variety_keys(requests, catalogue), ["request_id"])


def join_customer_seeds(requests: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seed ``items`` for each request whose customer has a seed.

    Pass materialized seeds, or Spark cannot split a partition skewed by one customer's requests.
    """
    return (
        get_customer_requests(requests)
        .join(seeds, "customer")
        .select("request_id", "items")
    )


def build_request_seeds(
    requests: DataFrame, seeds: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build each request's seed from the materialized customer ``seeds`` or from its varieties."""
    seeds_from_varieties = variety_seeds(get_variety_requests(requests), catalogue)
    return join_customer_seeds(requests, seeds).unionByName(seeds_from_varieties)


def explode_subsets(seeds: DataFrame) -> DataFrame:
    """Explode each seed into its non-empty subsets, numbered from "0" with the largest first."""
    keys = [name for name in seeds.columns if name != "items"]
    exploded_df = seeds.select(
        *keys, posexplode(subsets("items")).alias("number", "items")
    )
    return exploded_df.select(
        *keys, col("number").cast("string").alias("subset_id"), "items"
    )


def suggestions(seeds: DataFrame, rules: RuleIndex) -> DataFrame:
    """Return the ``labels`` that any rule predicts for any subset of each request's seed.

    The subsets do not need to be enumerated. A rule matches some subset if and only if the seed
    contains its antecedent, and the antecedent is itself a subset without the consequent. As a
    result, a label already in the seed is still suggested if the other labels predict it.
    """
    return (
        rules.firing(seeds)
        .groupBy("request_id")
        .agg(sorted_set("consequent").alias("labels"))
    )
