"""Streaming word counts over a message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    sha2,
    to_json,
    unhex,
)

from trug.functions.measures import epoch_minutes, period_start
from trug.functions.text import words
from trug.operators.ranking import top_k
from trug.operators.versions import build_key_range_predicate, filter_by_incoming_keys
from trug.registry import job
from trug.settings import BATCH_SECONDS
from trug.sources.messages import KafkaTopic
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import materialize
from trug.sources.tables import ShopDataSource
from trug.streaming.history import deduplicate_across_batches
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream


def read_message_stream(
    shop: ShopDataSource, topic: KafkaTopic | None, pace: StreamOptions
) -> DataFrame:
    """Stream messages from the Kafka topic if given, otherwise from ``topic_message``."""
    if topic is not None:
        return topic.stream(shop.spark)
    return shop.stream("topic_message", pace.files_per_batch)


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per ``word`` occurrence."""
    return messages.withColumn("word", explode(words("msg_value")))


def count_words(messages: DataFrame, *group_cols: str) -> DataFrame:
    return (
        tokenize_messages(messages)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("word_count"))
    )


def merge_word_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum partial counts from multiple micro-batches by ``group_cols`` and word."""
    return counts.groupBy(*group_cols, "word").agg(
        F.sum("word_count").alias("word_count")
    )


@job
def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count words in two-second tumbling windows of arrival time.

    Each micro-batch adds its counts to any existing counts for the same window and upserts the
    result, so ``word_counts`` always has one row per ``batch_start`` and word.
    """
    outputs = Outputs.of_job(spark, "stream_word_counts", out_dir)
    messages = read_message_stream(ShopDataSource(spark, data_dir), topic, pace).select(
        period_start("arrived_at", BATCH_SECONDS).alias("batch_start"), "msg_value"
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        counts = count_words(batch, "batch_start")
        if "word_counts" in commit:
            counts = materialize(counts)
            existing_counts = commit.read("word_counts", keys_of=counts)
            counts = merge_word_counts(
                counts.unionByName(existing_counts), "batch_start"
            )
        commit.upsert("word_counts", counts, ["batch_start", "word"])

    run_stream(messages, outputs, process_batch, pace)
    return outputs.read("word_counts")


@job
def stream_word_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each word's occurrence count, message count and last-seen timestamp.

    Totals persist in the state store across batches and restarts. Each micro-batch upserts the
    changed rows into ``word_totals``.
    """
    outputs = Outputs.of_job(spark, "stream_word_totals", out_dir)
    # View 0 holds all words, for word_count; view 1 holds distinct words, for message_count.
    views = array("words", array_distinct("words"))
    totals = (
        read_message_stream(ShopDataSource(spark, data_dir), topic, pace)
        .withColumn("words", words("msg_value"))
        .select("arrived_at", posexplode(views).alias("view", "words"))
        .select("arrived_at", "view", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("view") == 0).alias("word_count"),
            count_if(col("view") == 1).alias("message_count"),
            F.max("arrived_at").alias("last_seen"),
        )
    )

    def process_batch(commit: Commit, updated_totals: DataFrame) -> None:
        commit.upsert("word_totals", updated_totals, ["word"])

    run_stream(totals, outputs, process_batch, pace, output_mode="update")
    return outputs.read("word_totals")


@job
def stream_trending_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    places: int = 10,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Track the top words per one-minute event-time window, handling late and duplicate messages.

    Each micro-batch re-ranks every affected window, however old, and upserts ``top_words``. State
    is kept in ``word_counts`` (per-minute counts) and ``seen_messages`` (deduplication hashes).
    """
    outputs = Outputs.of_job(spark, "stream_trending_words", out_dir)
    dedup_key = to_json(array("msg_key", "msg_value", col("sent_at").cast("string")))
    messages = (
        read_message_stream(ShopDataSource(spark, data_dir), topic, pace)
        .dropna(subset=["sent_at", "msg_value"])
        .select(
            epoch_minutes("sent_at").alias("minute"),
            period_start("sent_at", 60).alias("minute_start"),
            unhex(sha2(dedup_key, 256)).alias("digest"),
            "msg_value",
        )
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_messages = deduplicate_across_batches(
            commit, "seen_messages", batch.distinct(), ["minute", "digest"]
        )
        commit.append(
            "word_counts",
            count_words(new_messages, "minute", "minute_start"),
            order=["minute"],
        )
        affected_minutes = new_messages.select("minute").distinct()
        partial_counts = commit.read("word_counts").filter(
            build_key_range_predicate(affected_minutes, "minute")
        )
        counts = merge_word_counts(
            filter_by_incoming_keys(partial_counts, affected_minutes, ["minute"]),
            "minute_start",
        )
        top_words = top_k(
            counts, ["minute_start"], [desc("word_count"), "word"], places
        )
        keys = ["minute_start", "place"]
        commit.upsert("top_words", top_words.select(*keys, "word", "word_count"), keys)

    run_stream(messages, outputs, process_batch, pace)
    return outputs.read("top_words")
