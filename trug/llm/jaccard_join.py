"""Exact Jaccard self-join of documents on their word n-grams, using prefix trees.

1. Documents with identical shingle sets form an equivalence class, represented by its lowest id.
2. ``candidate_groups`` groups the representatives so that similar ones share a group. Shingle sets
   are shuffled only for documents that belong to a group.
3. Each group is split into blocks of bounded size, and ``set_trie`` self-joins each block. A few
   typical members (pivots) are replicated to every block of their group to connect the blocks.
4. Members still outside their group's largest component are joined against all of its blocks.
   Pairs within that component are skipped because they are already connected, so a very large
   group of near duplicates takes linear work.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from trug.llm.arrays import run_starts
from trug.llm.candidate_groups import FrequentShingles, candidate_groups
from trug.llm.components import connected_components
from trug.llm.joins import filter_by_ids
from trug.llm.set_trie import find_similar_sets
from trug.llm.shingles import Similarity, shingle_sets
from trug.llm.workers import (
    ROWS_PER_CHUNK,
    Columns,
    map_batches,
    map_text_partitions,
    iter_rows,
)
from trug.operators.skew import salted_join
from trug.sources.scratch import materialize

# Target shingles per block. A minimum cost per document also bounds the number of small sets.
BLOCK_SHINGLES = 1 << 18
_MIN_DOCUMENT_COST = 256
_PIVOTS = 4

# A task emits shingles found in at least _MIN_REPEATS documents within _REPEAT_SPAN input shingles.
_MIN_REPEATS = 3
_REPEAT_SPAN = 1 << 21

_LINKS_SCHEMA = "node LONG, root LONG"
_PAIRS_SCHEMA = "doc_id LONG, other_id LONG, jaccard DOUBLE"


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus preprocessed for the Jaccard self-join.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle becomes
    a single shingle. Rows with a null text, no words or a null id match nothing. Rows that share an
    id are treated as one document with multiple texts. Other columns are ignored.

    ``membership`` has one row per input row: ``doc_id``, ``n_shingles`` and the
    ``representative`` of the documents with the same shingle set.
    """

    similarity: Similarity
    block_shingles: int
    membership: DataFrame
    _sets: DataFrame
    _members: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = BLOCK_SHINGLES,
    ) -> JaccardJoin:
        docs = docs.select(col("doc_id").cast("long"), "text")
        corpus_stats = materialize(_scan_corpus_stats(docs, similarity))
        membership = materialize(
            _assign_representatives(corpus_stats.filter(col("shingle").isNull()))
        )
        shingle_counts = corpus_stats.filter(col("shingle").isNotNull())
        frequent_shingles = docs.sparkSession.sparkContext.broadcast(
            FrequentShingles.of(shingle_counts)
        )

        docs = docs.filter(col("doc_id").isNotNull())
        representatives = membership.filter(col("doc_id") == col("representative"))
        candidates = candidate_groups(docs, frequent_shingles, similarity)
        candidates = materialize(
            candidates.join(representatives, "doc_id", "left_semi")
        )
        members = (
            _with_group_totals(candidates)
            .filter(col("members") > 1)
            .select("group", "doc_id")
        )
        members = materialize(members)
        sets = materialize(
            _build_shingle_sets(
                filter_by_ids(docs, members), frequent_shingles, similarity
            ).distinct()
        )
        members = materialize(_assign_blocks(members, sets, block_shingles))
        return cls(similarity, block_shingles, membership, sets, members)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the lowest id in the document's connected component.
        """
        links = self._join(self._within_blocks(), _spanning_links, _LINKS_SCHEMA)
        roots = connected_components(links.unionByName(self._links_within_ids()))
        multi_block_members = self._with_outsiders(roots)
        if not multi_block_members.filter("is_probe").isEmpty():
            cross_block_links = self._join(
                self._across_blocks(multi_block_members), _spanning_links, _LINKS_SCHEMA
            )
            roots = connected_components(roots.unionByName(cross_block_links))

        classes = self.membership.groupBy("representative").agg(
            count("*").alias("copies")
        )
        classes = classes.join(
            roots.toDF("representative", "root"), "representative", "left"
        )
        roots = materialize(
            classes.filter(col("root").isNotNull() | (col("copies") > 1))
        )
        with_roots = salted_join(
            self.membership, roots, "representative", "copies", col("doc_id")
        )
        component_id = coalesce("root", "representative").alias("component_id")
        return with_roots.select("doc_id", "n_shingles", component_id)

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs: ``doc_id``, a higher ``other_id``, ``jaccard``.

        Unlike ``components``, this is quadratic in the size of a near-duplicate group.
        """
        probes = self._members.filter(col("blocks") > 1).withColumn(
            "is_probe", lit(True)
        )
        tiles = self._within_blocks().unionByName(self._across_blocks(probes))
        return self._join(tiles, _all_links, _PAIRS_SCHEMA).distinct()

    def _within_blocks(self) -> DataFrame:
        all_block_ids = sequence(lit(0), col("blocks") - 1)
        block_ids = when(col("is_pivot"), all_block_ids).otherwise(array("block"))
        assignments = self._members.withColumn("block", explode(block_ids))
        return _assign_tiles(
            assignments.withColumn("probe_block", lit(-1)), stored=True, probe=True
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block of ``is_probe`` members with every block of its group."""
        probe_cost = F.sum(when(col("is_probe"), col("charge")))
        probe_blocks = ceil(probe_cost / self.block_shingles).alias("probe_blocks")
        members = _with_group_totals(members.drop("members"), probe_blocks)

        def explode_block_ids(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        build_side = members.withColumn(
            "probe_block", explode_block_ids("probe_blocks")
        )
        probe_side = members.filter("is_probe").withColumn(
            "block", explode_block_ids("blocks")
        )
        probe_side = probe_side.withColumn(
            "probe_block", _hash_block_id("probe_blocks")
        )
        return _assign_tiles(build_side, stored=True).unionByName(
            _assign_tiles(probe_side, probe=True)
        )

    def _with_outsiders(self, roots: DataFrame) -> DataFrame:
        """Return multi-block groups, with ``is_probe`` set outside each one's largest component."""
        multi_block_members = self._members.filter(col("blocks") > 1)
        with_roots = multi_block_members.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "doc_id"))
        )
        component_sizes = with_roots.groupBy("group", "root").count()
        main_root = F.max(struct("count", "root"))["root"].alias("main_root")
        main_roots = materialize(
            component_sizes.groupBy("group").agg(
                main_root, F.sum("count").alias("weight")
            )
        )
        joined = salted_join(with_roots, main_roots, "group", "weight", col("doc_id"))
        return materialize(
            joined.withColumn("is_probe", col("root") != col("main_root"))
        )

    def _links_within_ids(self) -> DataFrame:
        """Return links between the equivalence classes of different texts that share an id."""
        classes = self.membership.select("doc_id", col("representative").alias("node"))
        node_bounds = F.min("node").alias("root"), F.max("node").alias("highest")
        multi_class_ids = (
            classes.groupBy("doc_id")
            .agg(*node_bounds)
            .filter(col("root") < col("highest"))
        )
        links = classes.join(multi_class_ids, "doc_id").filter(
            col("root") < col("node")
        )
        return links.select("node", "root")

    def _join(self, tiles: DataFrame, find_links: Callable, schema: str) -> DataFrame:
        """Run the prefix-tree join on each tile and return the rows produced by ``find_links``."""
        similarity = self.similarity
        column_names = [field.split()[0] for field in schema.split(",")]

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            links = []
            for _, rows in groupby(iter_rows(batches), key=lambda row: row["tile"]):
                links += find_links(_Tile(list(rows)), similarity)
                if len(links) >= ROWS_PER_CHUNK:
                    yield dict(zip(column_names, zip(*links)))
                    links = []
            if links:
                yield dict(zip(column_names, zip(*links)))

        with_shingles = tiles.join(self._sets.select("doc_id", "shingles"), "doc_id")
        # Tiles cost far more per byte than other rows, so set an explicit partition count to stop
        # AQE from coalescing them into fewer tasks.
        num_partitions = int(
            tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = with_shingles.repartition(
            num_partitions, "tile"
        ).sortWithinPartitions("tile")
        return map_batches(partitioned, join_tiles, schema)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the lowest-id document in each connected component, with its row unchanged.

    Rows that share an id are deduplicated by keeping the one with the lowest text hash. Rows with
    a null id are always kept.
    """
    components = JaccardJoin.of(docs, similarity).components().dropna()
    is_duplicate = col("component_id") != col("doc_id")
    id_stats = components.groupBy("doc_id").agg(
        F.max(is_duplicate).alias("is_copy"), count("*").alias("n")
    )
    ids_to_dedupe = materialize(id_stats.filter(col("is_copy") | (col("n") > 1)))
    unique_docs = filter_by_ids(docs, ids_to_dedupe, "left_anti")
    repeated_ids = ids_to_dedupe.filter(~col("is_copy"))
    if repeated_ids.isEmpty():
        return unique_docs
    canonical_row = min_by(struct("*"), xxhash64("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids)
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )


class _Tile:
    """The input shingle sets for a single prefix-tree join."""

    def __init__(self, rows: list[dict]):
        self.doc_ids = np.array([row["doc_id"] for row in rows])
        self.sets = [np.frombuffer(row["shingles"], np.int64) for row in rows]
        self._stored = np.flatnonzero([row["stored"] for row in rows])
        self._probes = np.flatnonzero([row["probe"] for row in rows])

    def matches(
        self, similarity: Similarity
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return find_similar_sets(self.sets, self._stored, self._probes, similarity)


def _spanning_links(tile: _Tile, similarity: Similarity) -> list[tuple[int, int]]:
    """Link each non-root document to the lowest id in its connected component within the tile."""
    roots = tile.doc_ids.copy()
    for probe_index, match_indices, _ in tile.matches(similarity):
        matched_roots = roots[np.append(match_indices, probe_index)]
        if matched_roots.min() != matched_roots.max():
            roots[np.isin(roots, np.unique(matched_roots))] = matched_roots.min()
    is_non_root = roots != tile.doc_ids
    return list(zip(tile.doc_ids[is_non_root].tolist(), roots[is_non_root].tolist()))


def _all_links(tile: _Tile, similarity: Similarity) -> list[tuple[int, int, float]]:
    links, doc_ids = [], tile.doc_ids.tolist()
    for probe_index, match_indices, overlaps in tile.matches(similarity):
        for match_index, overlap in zip(match_indices.tolist(), overlaps.tolist()):
            if doc_ids[probe_index] < doc_ids[match_index]:
                union_size = (
                    len(tile.sets[probe_index]) + len(tile.sets[match_index]) - overlap
                )
                links.append(
                    (doc_ids[probe_index], doc_ids[match_index], overlap / union_size)
                )
    return links


def _scan_corpus_stats(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute per-document stats and partial counts of repeated shingles in a single scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_buffer, doc_id_buffer = [], []
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            sizes = [len(shingles) for shingles in sets]
            fingerprints = [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
            }
            shingle_buffer.append(np.concatenate(sets))
            doc_id_buffer.append(
                np.repeat(batch["doc_id"].fill_null(0).to_numpy(), sizes)
            )
            if sum(map(len, shingle_buffer)) >= _REPEAT_SPAN:
                yield _count_repeated_shingles(
                    np.concatenate(shingle_buffer), np.concatenate(doc_id_buffer)
                )
                shingle_buffer, doc_id_buffer = [], []
        if shingle_buffer:
            yield _count_repeated_shingles(
                np.concatenate(shingle_buffer), np.concatenate(doc_id_buffer)
            )

    schema = (
        "doc_id LONG, n_shingles LONG, fingerprint BINARY, shingle LONG, documents LONG"
    )
    return map_text_partitions(docs, scan_partition, schema)


def _count_repeated_shingles(shingles: np.ndarray, doc_ids: np.ndarray) -> Columns:
    order = np.argsort(shingles)
    shingles = shingles[order]
    starts = run_starts(shingles)
    counts = np.diff(starts, append=len(shingles))
    is_repeated = counts >= _MIN_REPEATS
    min_doc_ids = np.minimum.reduceat(doc_ids[order], starts)[is_repeated]
    return {
        "shingle": shingles[starts[is_repeated]],
        "documents": counts[is_repeated],
        "doc_id": min_doc_ids,
    }


def _assign_representatives(doc_stats: DataFrame) -> DataFrame:
    fingerprint = when(col("doc_id").isNotNull(), col("fingerprint"))
    doc_stats = doc_stats.select(
        "doc_id", "n_shingles", fingerprint.alias("fingerprint")
    )
    classes = doc_stats.dropna().groupBy("fingerprint")
    classes = classes.agg(F.min("doc_id").alias("lowest"), count("*").alias("copies"))
    classes = materialize(classes.filter(col("copies") > 1))
    joined = salted_join(doc_stats, classes, "fingerprint", "copies", col("doc_id"))
    representative = coalesce("lowest", "doc_id").alias("representative")
    return joined.select("doc_id", "n_shingles", representative)


def _build_shingle_sets(
    docs: DataFrame, frequent_shingles: Broadcast, similarity: Similarity
) -> DataFrame:
    """Compute each document's ``shingles``, block cost (``charge``) and rare-shingle fraction."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            nonempty_indices = [i for i, shingles in enumerate(sets) if len(shingles)]
            yield {
                "doc_id": batch["doc_id"].to_numpy()[nonempty_indices],
                "shingles": [sets[i].tobytes() for i in nonempty_indices],
                "charge": [
                    max(len(sets[i]), _MIN_DOCUMENT_COST) for i in nonempty_indices
                ],
                "novelty": [
                    np.mean(frequent_shingles.value.index.find(sets[i]) < 0)
                    for i in nonempty_indices
                ],
            }

    return map_text_partitions(
        docs,
        shingle_partition,
        "doc_id LONG, shingles BINARY, charge LONG, novelty DOUBLE",
    )


def _assign_blocks(
    members: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into ``blocks`` and mark its lowest-novelty members as pivots."""
    members = materialize(members.join(sets.drop("shingles"), "doc_id"))
    pivot_bucket = pmod(F.hash("doc_id"), _PIVOTS)
    sort_key = struct("novelty", "doc_id")
    pivots = array(
        *[F.min(when(pivot_bucket == i, sort_key))["doc_id"] for i in range(_PIVOTS)]
    )
    num_blocks = ceil(F.sum("charge") / block_shingles)
    return _with_group_totals(
        members, num_blocks.alias("blocks"), pivots.alias("pivots")
    ).select(
        "group",
        "doc_id",
        "charge",
        "members",
        "blocks",
        _hash_block_id("blocks").alias("block"),
        array_contains(array_compact("pivots"), col("doc_id")).alias("is_pivot"),
    )


def _with_group_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add the group size (``members``) and the given group-level aggregates to each member."""
    totals = materialize(
        members.groupBy("group").agg(count("*").alias("members"), *aggregates)
    )
    return salted_join(members, totals, "group", "members", col("doc_id"))


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _assign_tiles(
    assignments: DataFrame, stored: bool = False, probe: bool = False
) -> DataFrame:
    tile = array("group", "block", "probe_block").alias("tile")
    return assignments.select(
        tile, "doc_id", lit(stored).alias("stored"), lit(probe).alias("probe")
    )
