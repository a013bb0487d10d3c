"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored
from tariffscope.llm.words import _offsets, text_blocks

#: Terms are all runs of this many bytes, so that invented and inflected words share terms.
TERM_BYTES = 5
BLOCK = 128

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[[9, 10, 11, 12, 13]] = 32


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every term of every text, each as an integer of its bytes, and the row it belongs to."""
    offsets = _offsets(texts)
    first, last = int(offsets[0]), int(offsets[-1])
    if last - first < TERM_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[first:last]]
    n = len(data) - TERM_BYTES + 1
    packed = data[:n].copy()
    for i in range(1, TERM_BYTES):
        packed |= data[i: i + n] << np.uint64(8 * i)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = row[:n] == row[TERM_BYTES - 1:]
    return packed[inside], row[:n][inside]


class Vocabulary:
    """Finds the terms of a short list in texts, with a small table that rules out most others."""

    def __init__(self, found: list[int]):
        self.terms = np.sort(np.array(found, np.uint64))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(self.terms)] = True

    @staticmethod
    def _slot(packed: np.ndarray) -> np.ndarray:
        return (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text: the listed terms in it, by place in the list, and how often each occurs."""
        for first, end in text_blocks(texts):
            packed, row = terms(texts.slice(first, end - first))
            likely = self.maybe[self._slot(packed)]
            packed, row = packed[likely], row[likely]
            at = np.minimum(np.searchsorted(self.terms, packed), max(0, len(self.terms) - 1))
            real = self.terms[at] == packed if len(self.terms) else np.zeros(0, bool)
            keys, n = np.unique(row[real] * len(self.terms) + at[real], return_counts=True)
            cuts = np.searchsorted(keys, np.arange(end - first + 1) * len(self.terms))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield keys[a:b] % len(self.terms) if b > a else keys[a:b], n[a:b]


class ExampleIndex(NamedTuple):
    """Block-max inverted index of labelled examples.

    Examples lie in blocks of BLOCK; each term has a posting list per block and the largest
    weight in it. The sum of a query's weights times those maxima bounds every cosine in the
    block, so blocks are opened from the best bound down until no other can hold a neighbour.
    """

    vocabulary: Vocabulary
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    most: np.ndarray      # [term, block]
    starts: np.ndarray    # [term * blocks + block] into the postings
    places: np.ndarray
    weights: np.ndarray
    base_rate: float      # of examples without listed terms

    def vector(self, found: np.ndarray, n: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(n)) * self.idf[found]
        return weight / np.sqrt(np.sum(weight * weight))

    def nearest(self, found: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the highest cosine, exactly, and the cosines; ties go to the lower place."""
        query, blocks = self.vector(found, n), self.most.shape[1]
        bound = query @ self.most[found]
        best, where = np.zeros(0), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < best[-1] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for term, weight in zip(found, query):
                a, b = self.starts[term * blocks + block: term * blocks + block + 2]
                score[self.places[a:b]] += weight * self.weights[a:b]
            hit = np.flatnonzero(score)
            best, where = np.concatenate([best, score[hit]]), np.concatenate([where, hit + block * BLOCK])
            order = np.lexsort((where, -best.round(12)))[:k]
            best, where = best[order], where[order]
        return where, best

    def score(self, found: np.ndarray, n: np.ndarray, k: int) -> tuple[float, list[int]]:
        """Votes weighted by cosine, with one vote at the base rate; and the ids of the voters."""
        if not len(found):
            return self.base_rate, []
        where, cosine = self.nearest(found, n, k)
        return float((cosine @ self.toxic[where] + self.base_rate) / (cosine.sum() + 1)), self.ids[where].tolist()


def build_index(vocabulary: Vocabulary, idf: np.ndarray, examples: list) -> ExampleIndex:
    """``examples``: (id, toxic, places in the vocabulary, counts)."""
    plain = [e[1] for e in examples if not e[2]]
    known = sorted((e for e in examples if e[2]), key=lambda e: (e[2], e[3], e[0]))  # alike ones side by side
    blocks = max(1, -(-len(known) // BLOCK))
    index = ExampleIndex(vocabulary, idf, np.array([e[0] for e in known], np.int64), np.array([e[1] for e in known], float),
                         np.zeros((len(idf), blocks)), *[np.zeros(0)] * 3, (sum(plain) + 0.1) / (len(plain) + 1))
    term, place, weight = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for i, e in enumerate(known):
        found = np.array(e[2])
        term.append(found)
        place.append(np.full(len(found), i))
        weight.append(index.vector(found, np.array(e[3])))
    term, place, weight = map(np.concatenate, (term, place, weight))
    np.maximum.at(index.most, (term, place // BLOCK), weight)
    key = term * blocks + place // BLOCK
    order = np.argsort(key, kind="stable")
    starts = np.searchsorted(key[order], np.arange(len(idf) * blocks + 1))
    return index._replace(starts=starts, places=place[order] % BLOCK, weights=weight[order])


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 15, most_examples: int = 20_000,
                   most_terms: int = 1024, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Return ``(id, score, evidence)``, one row per row of ``docs``: the chance that the text is toxic.

    The classifier learns from ``labels(id, toxic)``: of rows with a label, the
    ``most_examples`` that come first by a hash of their id. The terms that mark toxic
    examples are chosen from these, at most ``most_terms``; how rare a term is comes from
    all documents. A text is compared with every example by cosine, and its nearest ones
    vote. ``evidence`` lists their ids. A text without such terms, an empty or a null one
    scores as examples without them do. Without labels every text scores 0.1.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic is not null")
              .groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(most_examples))
    examples = stored(texts.join(F.broadcast(chosen), "id"), "examples")
    n = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    marks = (examples.mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # Terms that toxic examples hold far more often than chance allows (three standard deviations).
    expected = (F.col("toxic") + F.col("clean")) * (n[0] / max(1, n[1]))
    surplus = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    marks = marks.where((surplus >= 3) & (F.col("toxic") * (n[1] - n[0]) >= 6 * F.col("clean") * n[0])).orderBy(surplus.desc(), "term").limit(most_terms)
    vocabulary = Vocabulary([r["term"] for r in marks.collect()])

    found = texts.mapInArrow(_count_documents(vocabulary), "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    frequency = {r["place"]: r["n"] for r in found}
    total = frequency.pop(-1, 0)
    idf = np.array([np.log((total + 1) / (frequency.get(i, 0) + 1)) + 1 for i in range(len(vocabulary.terms))])
    rows = examples.mapInArrow(_example_terms(vocabulary), "id long, toxic int, places array<int>, counts array<int>").collect()
    index = build_index(vocabulary, idf, [tuple(r) for r in rows])
    return texts.mapInArrow(_scorer(index, neighbours), f"`{id_col}` long, score double, evidence array<long>")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean examples each term occurs."""
    for batch in batches:
        toxic, texts = batch.column("toxic").to_numpy() > 0, batch.column("text")
        for first, end in text_blocks(texts):
            packed, row = terms(texts.slice(first, end - first))
            own = np.unique(packed << np.uint64(20) | row.astype(np.uint64))  # a block has fewer than 2**20 rows with terms
            term, start = np.unique(own >> np.uint64(20), return_index=True)
            if not len(term):
                continue
            marked = np.add.reduceat(toxic[first:end][(own & np.uint64((1 << 20) - 1)).astype(np.int64)].astype(np.int64), start)
            n = np.diff(np.append(start, len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(marked), pa.array(n - marked)], ["term", "toxic", "clean"])


def _count_documents(vocabulary: Vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.terms) + 1, np.int64)
        for batch in batches:
            n[-1] += batch.num_rows
            for places, _ in vocabulary.counts(batch.column("text")):
                n[places] += 1
        place = np.append(np.arange(len(n) - 1), -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["place", "n"])
    return count


def _example_terms(vocabulary: Vocabulary):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p.tolist(), n.tolist()) for p, n in vocabulary.counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(pa.int64()), batch.column("toxic"), pa.array([p for p, _ in found], pa.list_(pa.int32())),
                pa.array([n for _, n in found], pa.list_(pa.int32()))], ["id", "toxic", "places", "counts"])
    return find


def _scorer(index: ExampleIndex, neighbours: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(places, n, neighbours) for places, n in index.vocabulary.counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(pa.int64()), pa.array([s for s, _ in found], pa.float64()),
                pa.array([e for _, e in found], pa.list_(pa.int64()))], ["id", "score", "evidence"])
    return score
