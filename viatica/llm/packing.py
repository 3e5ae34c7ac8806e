"""Pack documents into training sequences using bounded-space online best-fit bin packing.

``tokenize_and_chunk`` splits documents into token chunks (pieces), ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the token ids. Only documents longer than
a sequence are split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import keyed_schema, runs_to_storage, sanitize_text
from viatica.llm.tokenizing import ID_BYTES, Encoder, ids_to_bytes
from viatica.llm.words import slice_text_batches
from viatica.operators.ordering import add_row_numbers
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open bins.

    A bitset indexes the open bins: bit f is set if some bin has exactly f free slots. The best fit is
    the lowest set bit at or above the piece's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.n_open = self.n_opened = 0
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Return the next piece's bin id and offset, closing the fullest bin if ``max_open`` would be exceeded."""
        if candidate_bits := self._free_spaces >> length:
            free = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free)
        else:
            if self.n_open == self.max_open and length < self.capacity:
                self._take(_lowest_set_bit(self._free_spaces))
            free, bin_id = self.capacity, self.n_opened
            self.n_opened += 1
        if free > length:
            self._bins[free - length].append(bin_id)
            self._free_spaces |= 1 << (free - length)
            self.n_open += 1
        return bin_id, self.capacity - free

    def _take(self, free: int) -> int:
        if len(self._bins[free]) == 1:
            self._free_spaces ^= 1 << free
        self.n_open -= 1
        return self._bins[free].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row, append ``eos_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian uint32 bytes. Null or empty text yields one piece containing only ``eos_id``. Rows with
    null or duplicate ids are treated as separate documents, and other columns are ignored. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = ids_to_bytes([eos_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or Encoder(tokenizer_json.value)
            rows, piece_indices, pieces = [], [], []
            for row, ids in enumerate(encoder.encode(batch["text"])):
                ids += eos_bytes
                for start in range(0, len(ids), piece_bytes):
                    rows.append(row)
                    piece_indices.append(start // piece_bytes)
                    pieces.append(ids[start : start + piece_bytes])
            columns = [
                batch["doc_id"].take(rows),
                pa.array(piece_indices, pa.int32()),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, keyed_schema(texts, "doc_id", "piece int, ids binary")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def stream_order(df: DataFrame) -> Column:
    """Return a sort key that preserves row order. File scans sort by file name, as Spark reads largest files first."""
    sort_keys = {"row": F.monotonically_increasing_id()}
    if df._jdf.queryExecution().analyzed().children().isEmpty():
        file = F.input_file_name()
        sort_keys = {
            "name_length": F.length(file),
            "file": file,
            "split": F.input_file_block_start(),
            **sort_keys,
        }
    return F.struct(*(value.alias(name) for name, value in sort_keys.items()))


@runs_to_storage
def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    max_open: int = 4096,
    shard_size: int = 32768,
    order: str | None = None,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Pieces are hash-partitioned into shards of about ``shard_size`` rows, each packed by its own
    ``BestFitPacker``. Each shard is processed in windows of about ``max_open`` pieces, longest first, so
    that short pieces can fill the gaps left by long ones while those bins are still open. Other columns
    pass through, and the result is deterministic.

    To preserve a curriculum, pass its sort column as ``order``. Shards and windows are then contiguous
    ranges of that ordering, nulls first, and all sequence ids in a shard are lower than those in the next.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    is_invalid = f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE"
    n_pieces, n_invalid = pieces.selectExpr(
        "count(*)", f"count_if({is_invalid})"
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}."
        )
    n_shards = max(math.ceil(n_pieces / shard_size), 1)
    n_windows = max(math.ceil(n_pieces / n_shards / max_open), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, max_open)
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            placement_type = pa.struct({"bin": pa.int64(), "offset": pa.int64()})
            yield batch.select(["row", "shard"]).append_column(
                "place", pa.array(placements, placement_type)
            )

    if order:
        rows = pieces.select(
            F.struct("*").alias("row"),
            "length",
            F.struct(F.col(order), "piece").alias("turn"),
        )
        keyed = add_row_numbers(rows, ["turn"], "lot", after=-1).drop("turn")
        window_size = max(math.ceil(n_pieces / n_shards / n_windows), 1)
        shard = F.expr(f"lot div {window_size * n_windows}")
        window_id = F.expr(f"lot div {window_size}")
        sequence_id = f"shard * {window_size * n_windows}L + place.bin"
    else:
        keyed = _with_shuffle_keys(pieces, shard_size)
        shard = F.pmod("lot", F.lit(n_shards))
        window_id = F.pmod(F.hash("lot"), F.lit(n_windows))
        sequence_id = f"place.bin * {n_shards} + shard"
    sharded = (
        keyed.withColumn("shard", shard.cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(window_id, F.desc("length"), "lot")
    )
    packed = sharded.mapInArrow(
        pack_partition,
        keyed_schema(sharded, "row", "shard int, place struct<bin:long,offset:long>"),
    )
    return packed.selectExpr("row.*", f"{sequence_id} AS sequence_id", "place.offset")


def _with_shuffle_keys(pieces: DataFrame, shard_size: int) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and a pseudorandom shuffle key, ``lot``.

    The key is a hash of ``doc_id``, ``piece`` and ``length``. If any combination is frequent enough to
    skew a shard (e.g. with null ids), keys are salted with the row's position in the materialized table.
    """
    key_columns = ["doc_id", "piece", "length"]
    if (
        not pieces.groupBy(key_columns)
        .count()
        .filter(f"count > {shard_size}")
        .isEmpty()
    ):
        key_columns.append(F.monotonically_increasing_id())
    return pieces.select(
        F.struct("*").alias("row"), "length", F.xxhash64(*key_columns).alias("lot")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
