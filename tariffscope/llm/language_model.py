"""Language-model scores from a weighted backoff automaton over word pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored
from tariffscope.llm.words import mix, text_blocks, word_hashes

#: Text that one task counts or scores at a time.
PART_BYTES = 12 << 20
#: Keys of a part are summed in so many steps.
RANGES = 16
#: How many observations the lower order is worth in every state.
BACKOFF_WEIGHT = 200.0

_END = np.uint64(0x5DEECE66D1234567)
_ONE, _PAIR = np.uint64(1), np.uint64(0x9FB21C651E98DF25)


def score_texts(docs: DataFrame, training: str = "true", part_bytes: int = PART_BYTES, backoff_weight: float = BACKOFF_WEIGHT,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a bigram automaton that learns from the rows where ``training`` holds.

    Returns one row per row of ``docs``: ``(id, n_tokens, n_known, train_tokens, base_score,
    score)``. Tokens are words with A-Z in lower case, then one end. Both scores are log10
    probabilities of the text: ``base_score`` by single tokens with one added to each count,
    ``score`` by the automaton. A null text is an empty one: its only token is the end.

    The automaton has a state for each last token. An arc leads to each token seen after it
    in training and weighs ``(pairs + w * p) / (count + w)``, where ``p`` is the token's
    probability without context and ``w`` the backoff weight. Other tokens take the failure
    arc, which weighs ``w / (count + w)``, to the root, and leave it with ``p``. So the
    weights that leave a state sum to one. A text is walked once from left to right.

    No task holds the automaton. Texts are dealt into parts of about ``part_bytes``. A part
    asks for the counts of the tokens and pairs that it holds, adding its own. The requests
    are summed by key, and answers go back only where the sum differs from what the part
    counted itself. Then each part walks its texts over its own piece of the automaton.
    Every part writes to every group of keys: for very large corpora, use larger parts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // part_bytes) + 1
    groups = 2 * parts
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts)).cast("int"))
    asked = texts.groupBy("part").applyInArrow(_ask(groups), "key_group int, part int, keys binary, counts binary")
    answers = stored(asked.groupBy("key_group").applyInArrow(
        _answer, "part int, key_group int, changed binary, counts binary, tokens long, distinct_tokens long"), "ngram-counts")
    total = answers.where("part is null").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct_tokens"), F.lit(0))).first()
    replies = answers.where("part is not null").select("part", "key_group", "changed", "counts")
    return texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        _walk(total[0], total[1], backoff_weight, groups),
        "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)


def _tokens(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of rows: first and last row, all tokens (an end after each text), and the texts' first tokens."""
    texts = table.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    for first, end in text_blocks(texts):
        words, at = word_hashes(texts.slice(first, end - first))
        yield first, end, np.insert(words, at[1:], _END), at + np.arange(end - first + 1)


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens (odd) and of each with the token before it (even); an end precedes every text."""
    before = np.roll(tokens, 1)  # the block's last token is an end
    return mix(tokens) | _ONE, mix(mix(before) * _PAIR + tokens) & ~_ONE


def _part_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a part, sorted, and how often each occurs in its training texts."""
    training = np.asarray(table.column("training").to_numpy(), bool)
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for first, end, tokens, at in _tokens(table):
        counted = np.repeat(training[first:end], np.diff(at))
        for own in _keys(tokens):
            unique, inverse = np.unique(own, return_inverse=True)
            keys.append(unique)
            counts.append(np.bincount(inverse, weights=counted, minlength=len(unique)).astype(np.uint32))
    return _merged(keys, counts)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sums over sorted lists of keys, one range of keys after the other: sorting takes several times its input in memory."""
    borders = np.array([(r << 64) // RANGES for r in range(1, RANGES)], np.uint64)
    cuts = [[0, *np.searchsorted(k, borders).tolist(), len(k)] for k in keys]
    sums = [_summed(*(np.concatenate([x[c[r]: c[r + 1]] for x, c in zip(column, cuts)]) for column in (keys, counts))) for r in range(RANGES)]
    return np.concatenate([k for k, _ in sums]), np.concatenate([n for _, n in sums])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[start], np.add.reduceat(counts, start, dtype=np.int64) if len(keys) else counts.astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as differences, byte by byte: the high bytes are mostly zero and compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> Iterator[np.ndarray]:
    size = np.dtype(kind).itemsize
    for value in column:
        yield np.cumsum(np.ascontiguousarray(np.frombuffer(value.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel(), dtype=kind)


def _group_cuts(keys: np.ndarray, groups: int) -> np.ndarray:
    """Where each group begins. Keys are sorted and evenly spread, so equal ranges of keys make the groups."""
    borders = [(g << 64) // groups for g in range(groups)]
    return np.append(np.searchsorted(keys, np.array(borders, np.uint64)), len(keys))


def _ask(groups: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = _part_counts(table)
        cuts = _group_cuts(keys, groups)
        part = table.column("part")[0].as_py()
        return pa.table({
            "key_group": pa.array(range(groups), pa.int32()), "part": pa.array([part] * groups, pa.int32()),
            "keys": pa.array([_packed(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "counts": pa.array([_packed(counts[a:b].astype(np.uint32)) for a, b in zip(cuts, cuts[1:])], pa.binary())})
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Sum the counts of a group of keys; tell each part the sums that it can't know itself.

    A part finds its keys again in the same order, so one bit for each says whether its sum follows.
    """
    asked = list(_unpacked(table.column("keys"), np.uint64))
    own = np.concatenate([*_unpacked(table.column("counts"), np.uint32)]).astype(np.int64)
    every = np.concatenate(asked)
    keys, sums = _summed(every, own)
    known = sums[np.searchsorted(keys, every)]
    single = (keys & _ONE).astype(bool)
    changed, counts, at = [], [], 0
    for mine in asked:
        differs = known[at: at + len(mine)] != own[at: at + len(mine)]
        changed.append(np.packbits(differs).tobytes())
        counts.append(_packed(known[at: at + len(mine)][differs]))
        at += len(mine)
    n = len(asked)
    return pa.table({"part": pa.array([*table.column("part").to_pylist(), None], pa.int32()),
                     "key_group": pa.array([*table.column("key_group").to_pylist(), None], pa.int32()), "changed": pa.array([*changed, b""], pa.binary()),
                     "counts": pa.array([*counts, b""], pa.binary()),
                     "tokens": pa.array([0] * n + [int(sums[single].sum())], pa.int64()),
                     "distinct_tokens": pa.array([0] * n + [int(np.count_nonzero(sums[single]))], pa.int64())})


def _walk(total: int, distinct: int, weight: float, groups: int):
    def walk(texts: pa.Table, replies: pa.Table) -> pa.Table:
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if not texts.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), **{n: pa.array([], pa.float64() if "score" in n else pa.int64()) for n in names}})
        keys, counts = _part_counts(texts)
        cuts = _group_cuts(keys, groups)
        for group, changed, sums in zip(replies.column("key_group").to_pylist(), replies.column("changed"), _unpacked(replies.column("counts"), np.int64)):
            own = counts[cuts[group]: cuts[group + 1]]
            own[np.unpackbits(np.frombuffer(changed.as_buffer(), np.uint8), count=len(own)).astype(bool)] = sums
        out: dict[str, list] = {n: [] for n in names}
        for first, end, tokens, at in _tokens(texts):
            single, pair = _keys(tokens)
            seen = counts[np.searchsorted(keys, single)]
            alone = (seen + 1) / (total + distinct + 1)
            state = np.roll(seen, 1)
            state[0] = seen[-1]
            step = (counts[np.searchsorted(keys, pair)] + weight * alone) / (state + weight)
            for name, values in (("n_known", seen > 0), ("base_score", np.log10(alone)), ("score", np.log10(step))):
                out[name].append(np.add.reduceat(values.astype(np.int64 if name == "n_known" else float), at[:-1]))
            out["n_tokens"].append(np.diff(at))
            out["train_tokens"].append(np.full(end - first, total))
        return pa.table({"id": texts.column("id").cast(pa.int64()), **{n: pa.array(np.concatenate(v)) for n, v in out.items()}})

    return walk
