"""Segmentation diagnostics: choice of segment count, cluster stability and customer migration."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from trug.concurrency import run_concurrently
from trug.functions.measures import charge_year
from trug.operators import centres, lines
from trug.operators.baskets import build_baskets, filter_larger_than
from trug.operators.clustering import Points, Segmentation, fit_kmeans
from trug.operators.profiles import filter_customer_purchases
from trug.plans.inputs import build_customer_profiles
from trug.plans.segment_model import SegmentModel
from trug.registry import job
from trug.settings import (
    PROFILE_SIZE_THRESHOLD,
    PROFILE_CUTOFF,
    RANDOM_SEED,
    SEGMENT_COUNT,
)
from trug.sources.outputs import Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource, create_local_dataframe


@job
def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_counts: Sequence[int] = range(2, 9),
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Run k-means for several segment counts and report cost and balance to help choose k.

    ``cost`` is the within-cluster sum of squared distances. Writes ``summary``, with one row
    per segment count.
    """
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff)
    points = Points.of(profiles.rows)

    def fit_with_cost(k: int) -> tuple[Segmentation, float]:
        model = fit_kmeans(points, k, seed)
        means = centres.compute_group_means(
            model.assign(profiles.rows), "segment", profiles.vocabulary.width
        )
        # A binary feature with mean p has variance p(1 - p).
        return model, float(
            sum(model.sizes[segment] * (p @ (1 - p)) for segment, p in means.items())
        )

    results = run_concurrently(
        spark, *[partial(fit_with_cost, k) for k in segment_counts]
    )
    results_by_k = dict(zip(segment_counts, results))
    rows = [
        (k, cost, model.balance_score, model.sizes)
        for k, (model, cost) in results_by_k.items()
    ]
    summary = create_local_dataframe(
        spark, rows, "k INT, cost DOUBLE, balance_score DOUBLE, sizes ARRAY<BIGINT>"
    )
    Outputs.of_job(spark, "segment_count_sweep", out_dir).publish("summary", summary)
    assignments = _assign_segments_per_fit(
        profiles.rows,
        {k: model for k, (model, _) in results_by_k.items()},
        "k",
        "segment",
    )
    return assignments.join(summary, "k").select(
        "k", "customer", "segment", "cost", "balance_score"
    )


@job
def segment_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = PROFILE_CUTOFF,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
    refits: int = 7,
) -> DataFrame:
    """Refit k-means with different seeds and measure the stability of each customer's segment.

    ``segment`` comes from the baseline fit with ``seed``. ``agreeing_refits`` counts the refits
    that assign the customer to the cluster overlapping most with that segment, and ``stability``
    is the fraction that do. ``companionship`` is the mean fraction of the segment assigned to
    the customer's cluster. Neither metric depends on how the refits number their clusters.
    """
    if refits < 1:
        raise ValueError(f"refits must be at least 1, got {refits}")
    profiles = build_customer_profiles(ShopDataSource(spark, data_dir), cutoff).rows
    points = Points.of(profiles)
    baseline_model, *refit_models = run_concurrently(
        spark,
        *[
            partial(fit_kmeans, points, segment_count, seed + n)
            for n in range(refits + 1)
        ],
    )
    assignments = _assign_segments_per_fit(
        baseline_model.assign(profiles),
        dict(enumerate(refit_models)),
        "refit",
        "cluster",
    )
    key_cols = ["segment", "refit", "cluster"]
    overlap_window = Window.partitionBy("segment", "refit").orderBy(
        desc("count"), "cluster"
    )
    overlaps = (
        assignments.groupBy(*key_cols)
        .count()
        .select(
            *key_cols,
            (row_number().over(overlap_window) == 1).alias("is_main"),
            (col("count") / baseline_model.segment_size).alias("share"),
        )
    )
    return (
        assignments.join(materialize(overlaps), key_cols)
        .groupBy("customer", "segment")
        .agg(
            count("*").cast("int").alias("refits"),
            count_if("is_main").cast("int").alias("agreeing_refits"),
            (count_if("is_main") / refits).alias("stability"),
            avg("share").alias("companionship"),
        )
    )


@job
def segment_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2023,
    second_year: int = 2024,
    segment_count: int = SEGMENT_COUNT,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Compare each customer's segment across two years, using a model fitted on the first.

    The segment is null for a year in which the customer has no profile, which identifies who
    joined or left. Writes the model as ``centres`` and ``vocabulary``; product groups not seen
    during training are ignored.
    """
    shop = ShopDataSource(spark, data_dir)
    years = [first_year, second_year]
    boxes = lines.filter_isin(
        shop.boxes.withColumn("year", charge_year()), "year", years
    )
    purchased_lines = filter_customer_purchases(lines.with_box(shop.lines, boxes))
    product_sets = materialize(
        filter_larger_than(
            build_baskets(purchased_lines, ["customer", "year"], "product"),
            PROFILE_SIZE_THRESHOLD,
        )
    )

    outputs = Outputs.of_job(spark, "segment_migration", out_dir)
    with outputs.commit() as commit:
        SegmentModel.fit(
            product_sets.filter(col("year") == first_year), segment_count, seed
        ).write(commit)
    assignments = SegmentModel.read(outputs).assign(product_sets)
    segments_by_year = (
        assignments.groupBy("customer").pivot("year", years).agg(F.max("segment"))
    )
    return segments_by_year.toDF("customer", *[f"segment_{year}" for year in years])


def _assign_segments_per_fit(
    profiles: DataFrame, models: dict[int, Segmentation], key_col: str, segment_col: str
) -> DataFrame:
    """Apply all models in a single scan, returning one row per profile and model.

    ``key_col`` holds the model's key in ``models`` and ``segment_col`` the assigned segment.
    """
    assignments = profiles
    for key, model in models.items():
        assignments = model.assign(assignments, f"_fit_{key}")
    structs = [
        struct(lit(n).alias(key_col), col(f"_fit_{n}").alias(segment_col))
        for n in models
    ]
    return assignments.select(*profiles.columns, inline(array(*structs)))
