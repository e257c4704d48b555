"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the context window, into full windows plus a remainder. The
pieces are randomly assigned to shards of bounded size, so every shard has the corpus's length
distribution and is packed independently. See Ding et al., "Fewer truncations improve language
modeling" (2024). Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from trug.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from trug.llm.encoding import ID_TYPE, Encoder
from trug.llm.workers import Columns, map_batches, map_text_partitions
from trug.operators.relational import unique_column_name
from trug.sources.scratch import materialize

# Each shard wastes about half a window compared with packing all pieces globally.
SHARD_PIECES = 8192

# Each distinct word is looked up once per slice, so larger slices encode more efficiently.
_SLICE_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``window`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. Null or empty text produces only ``end_id``. Every row is treated as
    a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    _check_window(window)
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_definition))

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, token_counts = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // window)
            doc_indices = parent_indices(piece_counts)
            starts = concat_ranges(np.zeros_like(token_counts), piece_counts) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            buffers = [
                None,
                *map(
                    pa.py_buffer, [lengths_to_offsets(lengths) * ID_TYPE.itemsize, ids]
                ),
            ]
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_indices), buffers
                ),
            }

    schema = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY"
    return map_text_partitions(
        docs.select("doc_id", "text"), tokenize_and_split, schema, _SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame, window: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` using best-fit decreasing.

    Each ``length`` must be between 1 and ``window``. Pieces in a sequence are contiguous from
    offset 0. Sequence ids are unique but not consecutive. Pieces of equal length are placed in
    input order. All other columns are preserved.
    """
    _check_window(window)
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "serial")
    shard_col = unique_column_name(pieces, "shard")
    # Materialized row ids are stable across task retries and unaffected by skew in the input ids.
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    num_shards = max(1, math.ceil(indexed_pieces.count() / shard_pieces))
    sorted_pieces = (
        indexed_pieces.withColumn(shard_col, pmod(xxhash64(row_id_col), num_shards))
        .repartition(shard_col)
        .sortWithinPartitions(shard_col, desc("length"), row_id_col)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_shard_id, open_windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch[shard_col].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    open_windows = OpenWindows(window)
                window_index, offset = open_windows.place(length)
                sequence_ids.append(window_index * num_shards + shard_id)
                offsets.append(offset)
            input_columns = dict(zip(batch.schema.names, batch.columns))
            yield input_columns | {"sequence_id": sequence_ids, "offset": offsets}

    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id LONG, offset LONG"
    return map_batches(sorted_pieces, pack_partition, schema)


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` before padding and ``piece_offsets``.

    A sequence is padded to ``window`` tokens unless its length is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )


class OpenWindows:
    """Track partially filled windows in a segment tree indexed by remaining capacity.

    A leaf stores its capacity if some window has exactly that much remaining, otherwise 0. Each
    internal node stores its subtree's maximum, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_capacity: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit window or a new one. Return the window index and offset."""
        if length is None or not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._largest[1] < length:
            window_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            window_index = self._with_capacity[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_capacity[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest[node] = capacity if self._with_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _check_window(window: int) -> None:
    if window < 1:
        raise ValueError("a window must hold at least 1 token")
