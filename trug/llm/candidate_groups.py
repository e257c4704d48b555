"""Candidate generation for near-duplicate detection: any two similar documents share a group.

Each shingle set is hash-partitioned into buckets. Two similar sets differ in at most ``d``
shingles, so they match on one of their ``d + 1`` largest buckets, and unrelated sets almost never
do. See Deng et al., "An efficient partition based method for exact set similarity joins" (2015).

Frequent shingles are excluded from the buckets, so boilerplate does not produce candidates. A set
left with too few buckets also uses prefix filtering: it emits its rarest shingles, one more than a
similar set can be missing. Neither filter causes false negatives, regardless of which shingles are
considered frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from trug.llm.arrays import (
    KeyIndex,
    hash_combine,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from trug.llm.shingles import Similarity, shingle_sets
from trug.llm.workers import Columns, map_text_partitions
from trug.operators.skew import salted_join
from trug.sources.scratch import materialize

# A frequent shingle accounts for at least 1 / MAX_FREQUENT of all repeats, bounding the index size.
MAX_FREQUENT = 500_000
MIN_FREQUENT_DOCUMENTS = 32

# Buckets per allowed shingle difference. The headroom lets a set skip its smallest buckets.
_PART_COUNT_FACTOR = 1.15


@dataclass(frozen=True)
class FrequentShingles:
    """Frequent shingles in ascending frequency order, each with its lowest observed document ID."""

    index: KeyIndex
    first_documents: np.ndarray

    @classmethod
    def of(cls, partial_counts: DataFrame) -> FrequentShingles:
        """Build the index from ``(shingle, documents, doc_id)`` partial counts."""
        shingle_counts = partial_counts.groupBy("shingle").agg(
            F.sum("documents").alias("documents"), F.min("doc_id").alias("doc_id")
        )
        total_count = partial_counts.agg(F.sum("documents")).first()[0] or 0
        min_count = max(MIN_FREQUENT_DOCUMENTS, total_count / MAX_FREQUENT)
        table = shingle_counts.filter(col("documents") >= min_count).toArrow()
        table = table.sort_by([("documents", "ascending"), ("shingle", "ascending")])
        return cls(KeyIndex(table["shingle"].to_numpy()), table["doc_id"].to_numpy())


def candidate_groups(
    docs: DataFrame, frequent: Broadcast, similarity: Similarity
) -> DataFrame:
    """Return distinct ``(group, doc_id)`` rows where similar, non-identical sets share a group.

    Signatures with the same minimum document ID form one group, which is then merged into that
    document's lowest group. Near-duplicates share many signatures but therefore end up in few
    groups. A frequent shingle's group is derived without a shuffle. Only signatures of rare
    shingles need grouping, and none of those is a hot key.
    """

    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            yield from build_postings(
                batch["doc_id"].to_numpy(), sets, frequent.value, similarity
            )

    postings = map_text_partitions(
        docs, generate_signatures, "signature LONG, doc_id LONG, group LONG"
    )
    signature_window = Window.partitionBy("signature")
    min_id = F.min("doc_id").over(signature_window)
    max_id = F.max("doc_id").over(signature_window)
    group = coalesce("group", when(min_id != max_id, min_id))
    members = materialize(
        postings.select(group.alias("group"), "doc_id").dropna().distinct()
    )
    min_groups = members.groupBy("doc_id").agg(F.min("group")).toDF("group", "lowest")
    groups = materialize(
        members.groupBy("group").count().join(min_groups, "group", "left")
    )
    merged = salted_join(members, groups, "group", "count", col("doc_id"))
    return merged.select(
        coalesce("lowest", "group").alias("group"), "doc_id"
    ).distinct()


def build_postings(
    doc_ids: np.ndarray,
    sets: list[np.ndarray],
    frequent: FrequentShingles,
    similarity: Similarity,
) -> Iterator[Columns]:
    """Yield signature postings for each shingle set.

    A pair is matched in the size class of its larger set, so each set emits signatures for every
    size class from its own up to that of its largest possible match.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    max_sizes = similarity.largest_partner(sizes)
    min_classes = _size_class(sizes)
    class_counts = np.where(
        max_sizes > sizes, _size_class(max_sizes) - min_classes + 1, 0
    )
    rows = parent_indices(class_counts)
    size_classes = concat_ranges(min_classes, class_counts)
    if not len(rows):
        return

    shingles = np.concatenate([sets[row] for row in rows])
    ranks = frequent.index.find(shingles)
    class_limits = 1 << size_classes
    num_buckets = (
        similarity.largest_partner(class_limits) - class_limits
    ) * _PART_COUNT_FACTOR + 1
    num_required = (max_sizes - sizes + 1)[rows]
    is_rare = ranks < 0
    entries, bucket_hashes = _largest_parts(
        parent_indices(sizes[rows])[is_rare],
        shingles[is_rare],
        np.ceil(num_buckets).astype(np.int64),
        num_required,
    )
    yield {
        "signature": hash_combine(bucket_hashes, size_classes[entries]),
        "doc_id": doc_ids[rows[entries]],
    }

    offsets = lengths_to_offsets(sizes[rows])
    prefix_entries = np.flatnonzero(
        np.bincount(entries, minlength=len(rows)) < num_required
    )
    if not len(prefix_entries):
        return
    prefixes = []
    for start, end in zip(
        offsets[prefix_entries].tolist(), offsets[prefix_entries + 1].tolist()
    ):
        frequency_order = start + np.argsort(ranks[start:end], kind="stable")
        prefixes.append(frequency_order[: similarity.most_missing(end - start) + 1])
    indices = np.concatenate(prefixes)
    entries = np.searchsorted(offsets, indices, "right") - 1
    yield from _prefix_postings(
        doc_ids[rows[entries]],
        size_classes[entries],
        shingles[indices],
        ranks[indices],
        frequent,
    )


def _largest_parts(
    entries: np.ndarray,
    shingles: np.ndarray,
    num_buckets: np.ndarray,
    num_required: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``num_required`` of each entry's largest buckets.

    Return the entry index and the sum of shingle hashes for each selected bucket.
    """
    # Buckets are equal-width hash ranges, so each one is contiguous in a sorted set.
    bucket_ids = ((shingles >> 32) + (1 << 31)) * num_buckets[entries] >> 32
    starts = run_starts(entries << 32 | bucket_ids)
    bucket_entries = entries[starts]
    lengths = np.diff(starts, append=len(shingles))
    order = np.argsort((bucket_entries << 32) - lengths, kind="stable")
    num_nonempty = np.bincount(bucket_entries, minlength=len(num_required))
    selected = order[
        concat_ranges(
            lengths_to_offsets(num_nonempty)[:-1],
            np.minimum(num_nonempty, num_required),
        )
    ]
    return bucket_entries[selected], np.add.reduceat(shingles, starts)[selected]


def _prefix_postings(
    doc_ids: np.ndarray,
    size_classes: np.ndarray,
    shingles: np.ndarray,
    ranks: np.ndarray,
    frequent: FrequentShingles,
) -> Iterator[Columns]:
    is_rare = ranks < 0
    yield {
        "signature": hash_combine(shingles[is_rare], -size_classes[is_rare]),
        "doc_id": doc_ids[is_rare],
    }
    groups = hash_combine(
        frequent.first_documents[ranks[~is_rare]], size_classes[~is_rare]
    )
    # A frequent shingle would be a hot key, so give each row a unique signature to avoid skew.
    signatures, indices = np.unique(
        hash_combine(groups, doc_ids[~is_rare]), return_index=True
    )
    yield {
        "signature": signatures,
        "doc_id": doc_ids[~is_rare][indices],
        "group": groups[indices],
    }


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)
