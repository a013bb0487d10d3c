"""Token ids as length-delimited binary records with checksums and a separate offset index.

A file is a run of records, each framed as

    length of the payload   8 bytes, little-endian
    masked checksum of it   4 bytes
    payload                 one byte with the width of an id (2 or 4), then the ids, little-endian
    masked checksum of it   4 bytes

A checksum is the CRC-32 of the bytes, rotated right by 15 bits plus a constant, so that a
checksum over bytes that hold checksums stays meaningful. The index, a Parquet table, tells
for each document its file, offset and length: a reader can take documents in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored

_MASK = 0xA282EAD8
_READ_BYTES = 8 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record. Ids below 65,536 take two bytes each."""
    narrow = not len(ids) or int(ids.max()) < 1 << 16
    payload = (b"\x02" + ids.astype("<u2").tobytes()) if narrow else (b"\x04" + ids.astype("<u4").tobytes())
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record; raises ValueError if a length or checksum doesn't fit."""
    size, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if masked_crc(record[:8]) != check or size != len(payload) \
            or masked_crc(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged token record")
    return np.frombuffer(payload, "<u2" if payload[0] == 2 else "<u4", offset=1)


def file_system(folder: str):
    """The Arrow file system of a folder (local, HDFS, S3, ...) and the folder's path in it."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts, end each with ``end_id``, write them in ascending id order; return the index.

    The index has ``(id, file, offset, length, start)``: ``start`` counts the tokens of all
    documents before this one. Files follow the order of ids, and so do the records in each.
    A null text is an empty one; rows with a null id come first; repeated rows are all
    written. A task that is run again writes a file of a new name, and the index lists only
    files of tasks that ended well. ``folder`` must be storage that all executors share.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    index = stored(ordered.mapInArrow(
        _writer(tokenizer_path, folder, end_id),
        "id long, part int, file string, offset long, length long, start_in_file long, n_tokens long"), "token-index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return index.join(base, "file").select(
        F.col("id").alias(id_col), "file", "offset", "length", (F.col("base") + F.col("start_in_file")).alias("start"))


def _writer(tokenizer_path: str, folder: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        from tariffscope.llm.encoding import encoder_for

        encoder, part = encoder_for(tokenizer_path), TaskContext.get().partitionId()
        store, root = file_system(folder)
        name = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex}.rec"
        offset = start = 0
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(name)
            lengths, counts = [], []
            for ids, cuts in encoder.encode(batch.column("text")):
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    record = frame(np.append(ids[a:b], np.uint32(end_id)))
                    out.write(record)
                    lengths.append(len(record))
                    counts.append(b - a + 1)
            size, n = np.array(lengths, np.int64), np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.full(len(n), part, np.int32)), pa.array([name.rpartition("/")[2]] * len(n), pa.string()),
                pa.array(offset + np.cumsum(size) - size), pa.array(size), pa.array(start + np.cumsum(n) - n), pa.array(n),
            ], ["id", "part", "file", "offset", "length", "start_in_file", "n_tokens"])
            offset, start = offset + int(size.sum()), start + int(n.sum())
        if out is not None:
            out.close()
    return write


def read_token_records(index: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read the documents that ``index`` lists: ``(id, start, n_tokens, ids_crc32)``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers. Both checksums
    of every record are verified. Records that follow each other are read together.
    """
    rows = index.select(F.col(id_col).alias("id"), "file", "offset", "length", "start")
    return rows.mapInArrow(_reader(folder), f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, source, held, begins = None, None, b"", 0
        for batch in batches:
            n, crc = [], []
            for file, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    if source:
                        source.close()
                    name, source, held = file, store.open_input_file(f"{root}/{file}"), b""
                if not begins <= at <= at + size <= begins + len(held):
                    held, begins = source.read_at(max(size, _READ_BYTES), at), at
                ids = unframe(held[at - begins: at - begins + size])
                n.append(len(ids))
                crc.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("start"), pa.array(n, pa.int64()), pa.array(crc, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"])
        if source:
            source.close()
    return read
