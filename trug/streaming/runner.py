"""Streaming query runner that applies each micro-batch to the output tables exactly once.

Order data can arrive arbitrarily late, so a watermark could never safely evict state. Most jobs
therefore keep state in their output tables instead of the state store. This uses only shared
storage, makes the state queryable, and lets batch plans reduce hot keys before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trug.settings import BATCH_SECONDS
from trug.sources.outputs import Commit, Outputs
from trug.sources.scratch import scratch_scope
from trug.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and retention options for a streaming query.

    By default the query processes all available data and stops; with ``follow`` it keeps running.
    ``files_per_batch`` limits a micro-batch by file count instead of bytes. ``keep_commits`` sets
    how many recent commits to retain: the running stream deletes data it wrote as soon as those
    commits no longer reference it.
    """

    follow: bool = False
    files_per_batch: int | None = None
    keep_commits: int | None = None


CATCH_UP = StreamOptions()


def run_stream(
    stream: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[Commit, DataFrame], None],
    pace: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` for each micro-batch in an atomic commit that records the batch ID.

    Spark replays a batch if the query stopped before checkpointing it. Replays are idempotent: a
    committed batch is not written again, and an uncommitted one leaves no visible output.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if outputs.batch_id is not None and batch_id <= outputs.batch_id:
            # Consume the replayed batch so that stateful operators can rebuild their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), outputs.commit(batch_id) as commit:
            process_batch(commit, batch)
        if pace.keep_commits is not None:
            outputs.discard_superseded(pace.keep_commits)

    interval = f"{BATCH_SECONDS} seconds"
    trigger = {"processingTime": interval} if pace.follow else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{outputs.path}/_stream")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if outputs.batch_id is None:
        # No data has arrived yet; commit an empty batch so the output tables exist for readers.
        commit_batch(
            create_local_dataframe(
                outputs.spark, [], stream.schema.toNullable().toDDL()
            ),
            -1,
        )
