"""Near-duplicate embeddings by small-world graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.components import connected_components
from tariffscope.llm.storage import stored

#: Vectors per shard at most; up to LEAST_SHARDS times as many, the number of shards stays the same.
SHARD_ROWS = 250_000
LEAST_SHARDS = 8
#: Planted copies in an audit: if a search finds all of so many, recall is RECALL or more with 95 % confidence.
AUDITED = 600
#: Queries compared with a whole shard at once.
BLOCK = 128
RECALL = 0.995
_ROUNDING = 1e-5


def similar_embeddings(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors of a cosine of ``least`` or more; return ``(id, n_links, component_id)`` per row.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest
    id reachable by links. A vector that is null, zero, or holds null or non-finite
    components is linked with nothing, and so are vectors of different lengths. Ids should be unique.

    Each shard gets a graph, and the vectors of every shard are searched in all graphs.
    Found pairs are confirmed in double precision. Each graph is audited with planted near copies
    of its own vectors: while a search misses more than 0.5 % of them, its beam is widened. Only
    a graph that fails with every beam has all its vectors compared. Links within a shard are
    merged into groups there, so that a vector passes on one link for each group it touches, not
    for each member.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    usable = rows.where("id is not null and vector is not null and size(vector) > 0").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).where(F.exists("vector", lambda x: x != 0))
    shards = max(LEAST_SHARDS, -(-usable.count() // SHARD_ROWS))
    dealt = usable.withColumn("length", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    graphs = stored(dealt.groupBy("length", "shard").applyInArrow(
        _builder(least), "length int, shard int, n int, beam int, ids binary, vectors binary, layers array<binary>, groups binary, links binary"), "graphs")
    asked = graphs.select("length", F.col("shard").alias("from_shard"), F.col("ids").alias("from_ids"), F.col("vectors").alias("from_vectors"))
    pairs = (asked.join(graphs.drop("links"), "length").where("from_shard <> shard")
             .repartition(shards * shards, "length", "from_shard", "shard"))
    across = pairs.mapInArrow(_searcher(least), "id long, n long, group_ids array<long>")
    within = graphs.mapInArrow(_own_links, "id long, n long, group_ids array<long>")
    links = stored(across.unionByName(within), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.explode("group_ids").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    return (rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def _audited_beam(graph, unit: np.ndarray, least: float, beam: int = 32) -> int:
    """The least beam, doubled from ``beam``, with which a search finds planted links.

    The audit draws up to AUDITED of the graph's vectors and turns each by a random angle that
    leaves a cosine between ``least`` and 1. A search from there must lead back to the vector.
    So recall is measured on any table, with or without links of its own. If no beam passes, the
    result is as large as the graph.
    """
    rng = np.random.default_rng(len(unit))
    drawn = rng.permutation(len(unit))[:AUDITED]
    source = unit[drawn]
    aside = rng.normal(size=source.shape)
    aside -= np.einsum("ij,ij->i", aside, source)[:, None] * source
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    cosine = rng.uniform(least, 1, (len(drawn), 1))
    planted = cosine * source + np.sqrt(1 - cosine ** 2) * aside
    while beam < len(unit):
        left, right = graph.within(planted, least - _ROUNDING, beam)
        if np.count_nonzero(drawn[left] == right) >= RECALL * len(drawn):
            return beam
        beam *= 2
    return len(unit)


def _links(graph, unit: np.ndarray, queries: np.ndarray, least: float, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of a cosine of ``least`` or more, confirmed in double precision.

    They come from the graph, searched with a beam that passes the audit. Where that beam is as
    large as the graph, all its vectors are compared instead.
    """
    beam = beam or _audited_beam(graph, unit, least)

    def near(first: int) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.nonzero(queries[first: first + BLOCK] @ unit.T >= least - _ROUNDING)
        return left + first, right

    if beam < len(unit):
        left, right = graph.within(queries, least - _ROUNDING, beam)
    else:
        left, right = (np.concatenate(x) for x in zip(*[near(i) for i in range(0, max(1, len(queries)), BLOCK)]))
    exact = np.concatenate([np.einsum("ij,ij->i", queries[left[i: i + 65536]], unit[right[i: i + 65536]])
                            for i in range(0, max(1, len(left)), 65536)])
    return left[exact >= least], right[exact >= least]


def _builder(least: float):
    def build(table: pa.Table) -> pa.Table:
        from tariffscope.llm.small_world import SmallWorld

        length = table.column("length")[0].as_py()
        ids = table.column("id").to_numpy()
        unit = pa.concat_arrays([c.flatten() for c in table.column("vector").chunks]).to_numpy().reshape(-1, length)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        order = np.random.default_rng(len(ids)).permutation(np.argsort(ids, kind="stable"))
        ids, unit = ids[order], unit[order]
        graph = SmallWorld(unit)
        beam = _audited_beam(graph, unit, least)
        left, right = _links(graph, unit, unit, least, beam)
        left, right = left[left != right], right[left != right]
        group = ids.copy()
        while True:  # smallest id over all links, then over whole chains
            before = group.copy()
            np.minimum.at(group, left, before[right])
            np.minimum.at(group, right, before[left])
            if np.array_equal(group, before):
                break
        count = np.bincount(left, minlength=len(ids)).astype(np.int64)
        return pa.table({
            "length": pa.array([length], pa.int32()), "shard": table.column("shard").slice(0, 1), "n": pa.array([len(ids)], pa.int32()),
            "beam": pa.array([beam], pa.int32()),
            "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([unit.tobytes()], pa.binary()),
            "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary())),
            "groups": pa.array([group.tobytes()], pa.binary()), "links": pa.array([count.tobytes()], pa.binary())})
    return build


def _numbers(value, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _found(ids: np.ndarray, n: np.ndarray, groups: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(groups, pa.list_(pa.int64()))], ["id", "n", "group_ids"])


def _own_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, links, groups in zip(*(batch.column(c) for c in ("ids", "links", "groups"))):
            yield _found(_numbers(ids, np.int64), _numbers(links, np.int64), _numbers(groups, np.int64).reshape(-1, 1).tolist())


def _searcher(least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tariffscope.llm.small_world import CHOSEN, SmallWorld

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                length = row["length"].as_py()
                unit = _numbers(row["vectors"], np.float64).reshape(-1, length)
                layers = [_numbers(x, np.int32).reshape(-1, 2 * CHOSEN) for x in row["layers"].values]
                ids, queries = _numbers(row["from_ids"], np.int64), _numbers(row["from_vectors"], np.float64).reshape(-1, length)
                left, right = _links(SmallWorld(unit, layers), unit, queries, least, row["beam"].as_py())
                touched = np.unique(np.stack([left, _numbers(row["groups"], np.int64)[right]], axis=1), axis=0)
                cuts = np.searchsorted(touched[:, 0], np.arange(len(ids) + 1))
                yield _found(ids, np.bincount(left, minlength=len(ids)).astype(np.int64),
                             [touched[a:b, 1].tolist() for a, b in zip(cuts, cuts[1:])])
    return search
