"""Packing tokenized documents into training sequences of a fixed length, with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.bin_completion import Filling, complete_bins
from tariffscope.llm.encoding import encoder_for
from tariffscope.llm.storage import stored

PIECES = "id long, piece int, start long, length long, ids_crc32 long, part int, place long"
PACKED = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a sequence; return ``(id, piece, start, length, ids_crc32,
    sequence_id, offset)``, one row per piece.

    A document is its ids without special tokens, then ``end_id``. Only those longer than
    ``capacity`` are cut, into pieces of that length and a rest. ``start`` counts the ids of the
    document before the piece, ``offset`` those of the sequence; ``ids_crc32`` is the CRC-32 of
    the ids as little-endian 32-bit integers. A null text is an empty one; repeated rows are all
    packed. ``tokenizer_path`` must exist on every machine.

    Which lengths share a sequence is decided for the whole corpus at once, from the number of
    pieces of each length: at most ``capacity`` numbers, however large the corpus. Pieces are
    numbered within their length, and the plan tells the place of each number.

    Texts are dealt evenly to tasks before they are encoded, since a table may come in a few
    large files that are read by one task each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = stored(texts.hint("rebalance").mapInArrow(_cutter(tokenizer_path, capacity, end_id), PIECES), "pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number"))
    return numbered.mapInArrow(_placer(complete_bins(lengths, capacity)), PACKED).withColumnRenamed("id", id_col)


def _cutter(tokenizer_path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = encoder_for(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            for ids, cuts in encoder.encode(batch.column("text")):
                texts = len(cuts) - 1
                ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
                begins = cuts + np.arange(texts + 1)
                size = np.diff(begins)
                each = -(-size // capacity)
                owner = np.repeat(np.arange(texts), each)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
                start = piece * capacity
                length = np.minimum(size[owner] - start, capacity)
                at = begins[owner] + start
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, texts).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(owner), part, np.int32)), pa.array(seen[length] + _repeats(length)),
                ], ["id", "piece", "start", "length", "ids_crc32", "part", "place"])
                seen += np.bincount(length, minlength=capacity + 1)
                row += texts
    return cut


def _repeats(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones come before it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    found = np.empty(len(values), np.int64)
    found[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered)
    return found


def placements(plan: list[tuple[int, Filling]]) -> dict[str, np.ndarray]:
    """The plan by length: from which number on (``key``: length and number) pieces lie in which
    sequences, how many in ``each``, and from which ``offset``. Sequences are numbered in order."""
    rows, taken, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, n in filling.items():
            first = taken.get(length, 0)
            rows.append(((length << 44) + first, sequence, n, offset))
            taken[length] = first + times * n
            offset += length * n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("key", "sequence", "each", "offset"), table.T))


def _placer(plan: list[tuple[int, Filling]]):
    at = placements(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            key = (length << 44) + batch.column("number").to_numpy()
            step = np.searchsorted(at["key"], key, side="right") - 1
            turn, slot = np.divmod(key - at["key"][step], at["each"][step])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at["sequence"][step] + turn), pa.array(at["offset"][step] + slot * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place
