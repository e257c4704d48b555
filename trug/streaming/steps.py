"""Jobs that write intermediate word count stages to tables for inspecting a topic's data."""

from pyspark.sql import DataFrame, SparkSession

from trug.registry import job
from trug.sources.messages import KafkaTopic
from trug.sources.outputs import Outputs
from trug.sources.tables import ShopDataSource
from trug.streaming.runner import CATCH_UP, StreamOptions, run_stream
from trug.streaming.words import read_message_stream, tokenize_messages


@job
def stream_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Write each message to ``messages`` exactly once, with its key and timestamps."""
    messages = read_message_stream(ShopDataSource(spark, data_dir), topic, pace)
    return _materialize_stream(
        messages, Outputs.of_job(spark, "stream_source", out_dir), "messages", pace
    )


@job
def stream_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Write each message's text to ``values``, omitting the sender key."""
    values = read_message_stream(ShopDataSource(spark, data_dir), topic, pace).select(
        "arrived_at", "msg_value"
    )
    return _materialize_stream(
        values, Outputs.of_job(spark, "stream_values", out_dir), "values", pace
    )


@job
def stream_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: KafkaTopic | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Write one row per token to ``words``, including empty tokens."""
    words = tokenize_messages(
        read_message_stream(ShopDataSource(spark, data_dir), topic, pace)
    )
    outputs = Outputs.of_job(spark, "stream_tokens", out_dir)
    return _materialize_stream(
        words.select("arrived_at", "word"), outputs, "words", pace
    )


def _materialize_stream(
    stream: DataFrame, outputs: Outputs, name: str, pace: StreamOptions
) -> DataFrame:
    run_stream(stream, outputs, lambda commit, batch: commit.append(name, batch), pace)
    return outputs.read(name)
