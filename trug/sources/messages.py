"""Kafka streaming source for text messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trug.functions.measures import utc_time


@dataclass(frozen=True)
class KafkaTopic:
    """A topic and its comma-separated brokers. Reading it requires Spark's Kafka connector.

    A new stream starts at the latest offsets, or at the earliest if ``from_start`` is set.
    A restarted stream resumes from its checkpoint.
    """

    brokers: str
    topic_name: str
    from_start: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic_name,
            "startingOffsets": "earliest" if self.from_start else "latest",
        }
        return decode_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message table schema.

    A Kafka record has a single timestamp, which is used for both ``sent_at`` and ``arrived_at``.
    """
    return records.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        utc_time("timestamp").alias("sent_at"),
        utc_time("timestamp").alias("arrived_at"),
    )
