"""Sample training documents for classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from trug.llm.workers import sanitize_text
from trug.sources.scratch import materialize

HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class SampleBound:
    """Upper limits on the training sample, independent of corpus size."""

    max_examples: int = 10_000
    max_example_bytes: int = 100_000_000


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the evaluation fold. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleBound
) -> DataFrame:
    """Return a sample of ``(text, label)`` rows, given labels as ``(doc_id, label)``.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    label = col("label").cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("lowest"), F.max(label).alias("label"))
        .filter(col("lowest") == col("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    return sample_texts(docs, consistent_labels.select("doc_id", "label"), limits)


def sample_texts(
    docs: DataFrame, candidates: DataFrame, limits: SampleBound
) -> DataFrame:
    """Materialize the full ``text`` of the candidates with the lowest ``doc_id`` hashes.

    The sample does not depend on partitioning, and ``rank`` gives it a deterministic pseudorandom
    order. Documents that share an id are deduplicated by keeping the text that sorts last.
    """
    ranked = candidates.filter(col("doc_id").isNotNull()).withColumn(
        "rank", xxhash64("doc_id")
    )
    # Hashes are uniform, so prefiltering with a loose cutoff avoids collecting a full top-k from
    # every partition.
    num_candidates = ranked.agg(approx_count_distinct("doc_id")).first()[0]
    fraction = (2 * limits.max_examples + 100) / max(num_candidates, 1)
    prefiltered = ranked.filter(col("rank") / 2.0**64 + 0.5 <= fraction).distinct()
    selected = prefiltered.orderBy("rank").limit(limits.max_examples)
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(selected), "doc_id"
    )
    sample = materialize(
        texts.groupBy(*selected.columns).agg(F.max("text").alias("text"))
    )

    sizes = (
        sample.select("rank", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("rank")
    )
    cutoff_index = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), limits.max_example_bytes, "right"
    )
    if cutoff_index < len(sizes):
        sample = sample.filter(col("rank") < sizes["rank"][cutoff_index].as_py())
    return sample.drop("doc_id")
