"""Which tokens of one tokenizer lie over which tokens of another, across a corpus.

Both tokenizers cut the same bytes. Places where both have a cut divide a text into groups, and
two tokens are linked where their bytes overlap. An array made beforehand maps each id of A to
the id of B with the same bytes. Most links follow it, so how many documents hold them is counted
in vectors as long as A's vocabulary. Only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.encoding import ColumnEncoder, encoder_for
from tariffscope.llm.storage import stored
from tariffscope.llm.token_records import file_system

#: Pairs of documents held by a task while it reads the table of counts once.
HELD_PAIRS = 30_000_000
#: Rows of a file of that table; a task holds one at a time.
COUNTS_PER_FILE = 4_000_000

#: ``pairs`` and ``times`` hold the distinct linked pairs of a row and how often each occurs; numbers of 255 and more are in ``many``.
ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary, many binary"
ALIGNED_NAMES = [c.split()[0] for c in ALIGNED.split(", ")]
SCORED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Vocabularies(NamedTuple):
    a: ColumnEncoder
    b: ColumnEncoder
    length_a: np.ndarray  # of each token, in bytes
    length_b: np.ndarray
    identity: np.ndarray  # the id of B with the bytes of each id of A, or -1
    pair_type: np.dtype   # the smallest that holds all pairs


@lru_cache(maxsize=2)
def _vocabularies(path_a: str, path_b: str) -> Vocabularies:
    a, b = encoder_for(path_a, special_as_text=True), encoder_for(path_b, special_as_text=True)
    bytes_a, bytes_b = a.token_bytes(), b.token_bytes()
    # Of ids of B with equal bytes (a character and its byte form), the model writes the higher one.
    same = {token: i for i, token in enumerate(bytes_b) if token}
    identity = np.array([same.get(token, -1) for token in bytes_a], np.int64)
    pair_type = np.min_scalar_type(len(bytes_a) * len(bytes_b))
    return Vocabularies(a, b, np.array([*map(len, bytes_a)]), np.array([*map(len, bytes_b)]), identity, pair_type)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per row.

    ``path_a`` names a byte-level ``tokenizers`` file, ``path_b`` a ``sentencepiece`` model with
    byte fallback; both must exist on every machine. A pair's count is the number of rows that
    hold it linked. ``count_sum`` adds it up over all links of a row; ``n_best`` tells how many of
    its links have the highest count of their A id, ties included. ``groups_sha256`` is the digest
    of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts get a space in front. Special tokens inside them are ordinary text. A null or empty text
    has no tokens, nor has one that holds U+2581, which B reads as a space: all numbers are 0 and
    the digest is ''. Repeated rows count once each.
    """
    v = _vocabularies(path_a, path_b)
    size_b = len(v.length_b)  # a pair is one number: A's id times this, plus B's
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    aligned = stored(texts.mapInArrow(_aligner(path_a, path_b), ALIGNED), "aligned")
    counts = stored(aligned.select("pairs").mapInArrow(_pair_counter(path_a, path_b), "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {size_b}")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    ranked = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    files = counts.count() // COUNTS_PER_FILE + 1
    table = stored(ranked.repartitionByRange(files, "pair").sortWithinPartitions("pair"), "pair-ranks")
    scored = aligned.mapInArrow(_scorer(sorted(table.inputFiles()), v.pair_type), SCORED)
    return scored.withColumnRenamed("id", id_col)


def _aligner(path_a: str, path_b: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(path_a, path_b)
        for batch in batches:
            text = batch.column("text")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(pa.scalar("", text.type), text, " "))
            row = 0
            for a, b in zip(v.a.encode(text), v.b.encode(text)):
                found = align_block(*a, *b, v)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(a[1]) - 1), *found], ALIGNED_NAMES)
                row += len(a[1]) - 1
    return align


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    found = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=found[1:])
    return found


def align_block(ids_a: np.ndarray, cuts_a: np.ndarray, ids_b: np.ndarray, cuts_b: np.ndarray, v: Vocabularies) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after the id, for texts whose tokens are ids[cuts[i]:cuts[i + 1]].

    All cuts of both tokenizers are marked on one line of bytes. Between two marks lies exactly
    one token of each, so the stretches between marks are the links, and marks of both close groups.
    """
    same = np.diff(_sums(v.length_a[ids_a])[cuts_a]) == np.diff(_sums(v.length_b[ids_b])[cuts_b])
    ids_a, n_a = ids_a[np.repeat(same, np.diff(cuts_a))].astype(np.int64), np.diff(cuts_a) * same
    ids_b, n_b = ids_b[np.repeat(same, np.diff(cuts_b))].astype(np.int64), np.diff(cuts_b) * same
    end_a, end_b = np.cumsum(v.length_a[ids_a]), np.cumsum(v.length_b[ids_b])
    marks = np.zeros((int(end_a[-1]) if len(end_a) else 0) + 1, np.uint8)
    marks[end_a] = 1
    marks[end_b] |= 2
    at = np.flatnonzero(marks)
    ends_a, ends_b, closes = (marks[at] & 1).astype(bool), marks[at] >= 2, marks[at] == 3
    before_a, before_b, groups = _sums(ends_a), _sums(ends_b), _sums(closes)
    text_ends = np.concatenate([[0], end_a])[_sums(n_a)]
    links = np.searchsorted(at, text_ends, side="right")
    size = len(v.length_b)
    key = np.repeat(np.arange(len(same)), np.diff(links)) * (size * len(v.length_a)) + ids_a[before_a[:-1]] * size + ids_b[before_b[:-1]]
    distinct, times = np.unique(key, return_counts=True)
    text, pair = np.divmod(distinct, size * len(v.length_a))
    cuts = np.searchsorted(text, np.arange(len(same) + 1))

    # The groups as text: A's tokens of a group, then B's, each followed by the sign that comes after it.
    last = np.flatnonzero(closes) + 1
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], before_b[last]])[groups[:-1][ends_a]]
    place_b = np.arange(len(ids_b)) + before_a[last][groups[:-1][ends_b]]
    ids, sign = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    sign[place_a[closes[ends_a]]], sign[place_b[closes[ends_b]]] = ord("|"), ord(";")
    written, begins = _written(ids, sign)
    own = begins[_sums(n_a + n_b)].tolist()
    digests = [hashlib.sha256(written[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(own[:-1], own[1:])]

    packed, few = pair.astype(v.pair_type), np.minimum(times, 255).astype(np.uint8)
    return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups[links])), pa.array(np.diff(links)), pa.array(digests, pa.string()),
            _binary(packed, cuts), _binary(few, cuts), _binary(times[times >= 255].astype(np.int64), _sums(times >= 255)[cuts])]


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _numbers(column: pa.Array, kind) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column written by ``_binary``, and how many each row has."""
    column = column.cast(pa.large_binary())
    raw = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[raw[0]: raw[-1]]
    return data.view(kind), np.diff(raw) // np.dtype(kind).itemsize


@lru_cache(maxsize=1)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([str(i) for i in range(n)], "S")
    digits = text.view(np.uint8).reshape(n, -1)
    return digits, (digits > 0).sum(axis=1)


def _written(ids: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in decimal with its sign after it, as bytes, and where each begins."""
    digits, length = _decimals(1 << int(ids.max(initial=1)).bit_length())
    begins = _sums(length[ids] + 1)
    out = np.empty(begins[-1], np.uint8)
    for k in range(digits.shape[1]):
        some = np.flatnonzero(length[ids] > k)
        out[begins[some] + k] = digits[ids[some], k]
    out[begins[1:] - 1] = sign
    return out, begins


def _pair_counter(path_a: str, path_b: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(path_a, path_b)
        one_to_one = np.zeros(len(v.length_a), np.int64)
        for batch in batches:
            pairs = _numbers(batch.column("pairs"), v.pair_type)[0].astype(np.int64)
            a, b = np.divmod(pairs, len(v.length_b))
            regular = v.identity[a] == b
            one_to_one += np.bincount(a[regular], minlength=len(one_to_one))
            yield _counted(*np.unique(pairs[~regular], return_counts=True))
        a = np.flatnonzero(one_to_one)
        yield _counted(a * len(v.length_b) + v.identity[a], one_to_one[a])
    return count


def _counted(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _scorer(files: list[str], pair_type: np.dtype):
    """Looks up the pairs of many rows at once, so that the table of counts is read few times."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("pairs").nbytes // pair_type.itemsize
            if size >= HELD_PAIRS:
                yield from _scores(held, files, pair_type)
                held, size = [], 0
        if held:
            yield from _scores(held, files, pair_type)
    return score


def _scores(held: list[pa.RecordBatch], files: list[str], pair_type: np.dtype) -> Iterator[pa.RecordBatch]:
    from pyarrow.parquet import read_table

    pairs = [_numbers(b.column("pairs"), pair_type) for b in held]
    unique, where = np.unique(np.concatenate([p for p, _ in pairs]), return_inverse=True)
    n, best = np.zeros(len(unique), np.int64), np.zeros(len(unique), bool)
    for file in files:
        store, path = file_system(file)
        part = read_table(path, filesystem=store)
        known = part.column("pair").to_numpy()
        if len(known):
            mine = slice(*np.searchsorted(unique, [known[0], known[-1] + 1]))
            at = np.searchsorted(known, unique[mine])
            n[mine], best[mine] = part.column("n").to_numpy()[at], part.column("best").to_numpy()[at]
    begin = 0
    for batch, (own, each) in zip(held, pairs):
        at, begin = where[begin: begin + len(own)], begin + len(own)
        times = _numbers(batch.column("times"), np.uint8)[0].astype(np.int64)
        times[times == 255] = _numbers(batch.column("many"), np.int64)[0]
        cuts = _sums(each)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "n_a", "n_b", "n_groups", "n_links")), pa.array(np.diff(_sums(times * best[at])[cuts])),
             pa.array(np.diff(_sums(times * n[at])[cuts])), batch.column("groups_sha256")],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
