"""Micro-batch lookups that avoid shuffling large history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trug.operators import lines
from trug.operators.versions import build_key_range_predicate, filter_by_incoming_keys
from trug.sources.outputs import Commit
from trug.sources.scratch import materialize


def purchased_lines(batch: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join the batch's lines to purchased boxes, scanning only the relevant ``box_id`` ranges."""
    box_ids = batch.select(col("cart_box").alias("box_id"))
    return lines.with_box(
        batch,
        lines.keep_purchased(boxes).filter(
            build_key_range_predicate(box_ids, "box_id")
        ),
    )


def stored(commit: Commit, name: str, incoming: DataFrame) -> DataFrame:
    """Return existing rows for the incoming keys, or no rows if the table does not exist yet."""
    return commit.read(name, keys_of=incoming) if name in commit else incoming.limit(0)


def deduplicate_across_batches(
    commit: Commit, name: str, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with keys not seen in earlier batches, and append those keys to table ``name``.

    ``incoming`` must already be unique on ``keys``. The first key should be an integer so that
    unrelated key ranges can be pruned from the scan.
    """
    new_rows = materialize(incoming)
    if name in commit:
        duplicate_keys = filter_by_incoming_keys(
            commit.read(name).filter(build_key_range_predicate(new_rows, keys[0])),
            new_rows,
            keys,
        )
        new_rows = materialize(new_rows.join(duplicate_keys, list(keys), "left_anti"))
    commit.append(name, new_rows.select(*keys), order=keys[:1])
    return new_rows
