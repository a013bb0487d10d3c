"""Near-duplicate documents by a minwise similarity join over shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.components import connected_components
from tariffscope.llm.storage import Store, stored, temporary
from tariffscope.llm.words import mix, text_blocks, word_hashes

#: Minwise tokens kept of each set. Sets share a node where as many as TOGETHER chosen ones agree.
MINIMA = 32
TOGETHER = 3
#: In nodes up to this size, all that stay outside the pivot's group are compared.
SMALL_NODE = 8
#: Chance at most that a pair of the least similarity shares no node.
MOST_MISSED = 0.001
#: Pairs whose minima agree less often can't plausibly reach the least similarity (over four standard deviations).
SLACK = 0.3
#: Longs of the parity bits of a set: each shingle flips one of the bits.
PARITY_LONGS = 16
#: Shingles are counted by so many leading bits of their hashes, to put the rare ones first.
COUNTED_BITS = 18
#: Bits of a membership filter for each id in it; one in so many other ids passes, too.
FILTER_BITS = 16

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 64, MINIMA, dtype=np.uint64) | np.uint64(1)
_MASKS = _random.integers(0, 1 << 64, MINIMA, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one shingle, the whole sequence; without words it has none.
    """
    for first, end in text_blocks(texts):
        hashes, at = word_hashes(texts.slice(first, end - first))
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for i in range(width):
            runs = mix(runs + hashes[i: i + len(runs)])
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a: b - width + 1])
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole + h)
                yield whole


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of MINIMA hash functions, as 32-bit integers."""
    least = np.full(MINIMA, ~np.uint64(0))
    for i in range(0, len(shingles), 1 << 14):
        part = (shingles[i: i + (1 << 14), None] ^ _MASKS) * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Which of the bits an odd number of shingles falls on. Two sets differ by one shingle at least for each bit that differs."""
    bits = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * PARITY_LONGS), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    Two documents are linked if their sets of ``width``-word shingles (A-Z in lower case)
    share at least ``percent`` % of their union. Returns ``(id, n_shingles, component_id)``,
    one row per row of ``docs``; ``component_id`` is the smallest id in the group. A text
    without words, or a null one, is linked with nothing. Rows that repeat an id count as
    one document. A row with a null id is compared with nothing.

    Equal sets are one set from the start. Sets that agree in a few chosen minwise tokens share
    a node. In every node, all are compared with one member, those that it doesn't reach with
    another, and those still outside with all, so that no link between groups is missed there.
    For the last, large nodes are searched by the rarest shingles of their sets, one of which
    similar sets share. Pairs whose parity bits show that their sets differ too much are dropped
    where they arise. Links are confirmed on the full sets. A pair is missed only if it shares
    no node; there are so many choices of tokens that the chance of this is at most MOST_MISSED.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(width), "id long, n_shingles long, high long, low long, minima array<int>, parity array<long>"), "sketches")
    sets = stored(sketches.where("n_shingles > 0 and id is not null").groupBy("high", "low")
                  .agg(F.min(F.struct("id", "minima", F.struct("n_shingles", "parity").alias("bits"))).alias("s")).select("high", "low", "s.id", "s.minima", "s.bits"), "sets")
    with temporary(docs.sparkSession) as kept:
        nodes = stored(_leaves(sets, percent, kept), "nodes")

    def linked(partners: DataFrame) -> DataFrame:
        pairs = partners.where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        with temporary(docs.sparkSession) as kept:
            return stored(_confirmed(kept(_plausible(pairs, sets, percent), "pairs"), texts, width, percent, kept), "links")

    links = linked(nodes.select("id", F.col("pivot").alias("other")))
    groups = connected_components(links)
    for partners in (_second_pivots, lambda known: _all_others(known).unionByName(_by_rare_shingles(known, sets, texts, width, percent))):
        more = linked(partners(_with_groups(nodes, groups)))
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links)
    of_set = (sets.join(groups, "id", "left")
              .select("high", "low", F.coalesce("component", "id").alias("component_id")))
    return (sketches.join(of_set, ["high", "low"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, high, low, least, bits = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n.append(len(shingles))
                high.append(int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)))
                low.append(int(np.add.reduce(shingles).view(np.int64)))
                least.append(minima(shingles))
                bits.append(parity(shingles))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                _lists(least, MINIMA, np.int32), _lists(bits, PARITY_LONGS, np.int64),
            ], ["id", "n_shingles", "high", "low", "minima", "parity"])
    return sketch


def _lists(rows: list[np.ndarray], width: int, kind: type) -> pa.ListArray:
    flat = np.concatenate([np.zeros(0, kind), *rows])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.array(flat))


def missed(similarity: float, choices: int) -> float:
    """The chance that a pair agrees in all tokens of none of so many choices."""
    return sum(comb(MINIMA, equal) * similarity ** equal * (1 - similarity) ** (MINIMA - equal)
               * (1 - comb(equal, TOGETHER) / comb(MINIMA, TOGETHER)) ** choices for equal in range(MINIMA + 1))


def chosen_tokens(percent: int) -> list[list[int]]:
    """The places of the tokens that name each node of a set: the fewest choices that keep the chance of a miss within MOST_MISSED."""
    choices = next((n for n in range(1, 512) if missed(percent / 100, n) <= MOST_MISSED), 512)
    rng, places = np.random.default_rng(percent), []
    while len(places) < choices:  # choices from one shuffle have no token in common
        places += rng.permutation(MINIMA)[:MINIMA // TOGETHER * TOGETHER].reshape(-1, TOGETHER).tolist()
    return places[:choices]


def _leaves(sets: DataFrame, percent: int, kept: Store) -> DataFrame:
    """The nodes of all sets as ``(node, id, pivot, second)``; sets that are alone in a node are left out."""
    tokens = F.transform(F.lit(chosen_tokens(percent)), lambda places: F.xxhash64(places, F.transform(places, lambda i: F.get("minima", i))))
    members = sets.select(F.explode(tokens).alias("node"), "id")
    shared = kept(members.groupBy("node").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id")).alias("pivot"),
                                              F.min_by("id", F.xxhash64("node", "id")).alias("second"))
                  .where("n > 1").select("node", "pivot", "second"), "shared")
    return members.join(shared, "node").select("node", "id", "pivot", "second")


def _agreement(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / MINIMA


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets could be similar by their sizes and parity bits; true for all that are."""
    differing = sum((F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i)))) for i in range(PARITY_LONGS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose minima agree about as often as those of similar sets do, and whose parity bits allow it."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("minima").alias(f"of_{name}"), F.col("bits").alias(f"bits_{name}"))

    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(_may_be_similar("bits_a", "bits_b", percent) & (_agreement(F.col("of_a"), F.col("of_b")) >= percent / 100 - SLACK))
            .select("a", "b"))


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes with the groups of their members and pivots, as far as links are known."""
    for name, of in (("id", "group"), ("pivot", "of_pivot"), ("second", "of_second")):
        known = groups.select(F.col("id").alias(name), F.col("component").alias(of))
        nodes = nodes.join(known, name, "left").withColumn(of, F.coalesce(of, name))
    return stored(nodes, "known")


def _second_pivots(known: DataFrame) -> DataFrame:
    """Other pivots, different ones in every tree, for members that the first pivots left outside."""
    return known.where("group <> of_second").select("id", F.col("second").alias("other"))


def _with_outsiders(known: DataFrame) -> DataFrame:
    """Nodes with members outside the group of their pivot, and whether they are small."""
    return (known.groupBy("node").agg((F.count("*") <= SMALL_NODE).alias("small"), F.count_if(F.col("group") != F.col("of_pivot")).alias("n"))
            .where("n > 0").select("node", "small"))


def _all_others(known: DataFrame) -> DataFrame:
    """In small nodes, all members for those that are still outside the group of the pivot."""
    known = known.join(_with_outsiders(known).where("small"), "node", "left_semi")
    outside = known.where("group <> of_pivot").select("node", F.col("id").alias("other"), F.col("group").alias("of_other"))
    return (outside.join(known, "node").where("of_other <> group and (group = of_pivot or other < id)").select("id", "other"))


def _by_rare_shingles(known: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """In large nodes, all that may be similar to those that are still outside the group of the pivot.

    The shingles of each set are put in one order, the rarest in these nodes first, as far as
    counts by a part of their hashes tell. Similar sets a and b share at least
    (|a| + |b|) * s / (1 + s) shingles for a similarity of s. So the first that they share has
    so many from there on in both, which leaves few partners in a crowd of near copies: their
    own changes are rare and come first.
    """
    known = known.join(_with_outsiders(known).where("not small"), "node", "left_semi")
    with temporary(known.sparkSession) as kept:
        members = kept(known.groupBy("id").agg(F.first("group").alias("group"), F.max(F.col("group") != F.col("of_pivot")).alias("outside"))
                       .join(sets.select("id", "bits"), "id"), "members")
        listed = _texts_of(texts, members)
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        counted = listed.mapInArrow(_counter(width), "part int, n long").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
        counts[counted.column("part").to_numpy()] = counted.column("n").to_numpy()
        first = kept(listed.mapInArrow(_rarest(width, percent, counts), "id long, size long, left long, shingle long").join(members, "id"), "rarest")
        outside = first.where("outside").select("shingle", F.col("id").alias("other"), F.col("size").alias("of_size"),
                                                F.col("left").alias("of_left"), F.col("group").alias("of_other"), F.col("bits").alias("of_bits"))
        enough = (100 + percent) * F.least("left", "of_left") >= percent * (F.col("size") + F.col("of_size"))
        similar = enough & _may_be_similar("bits", "of_bits", percent)
        return stored(outside.join(first, "shingle").where((F.col("of_other") != F.col("group")) & similar).select("id", "other").distinct(), "rare")


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``, and few others.

    A bitmap of the hashes of ``ids`` goes to where the texts lie, so that only these texts are ever shuffled.
    """
    bits = FILTER_BITS * max(1, ids.count())
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    bitmap = (ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("at"))
              .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("bitmap")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.where("id is not null").withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "part")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select("id", "text"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int, kept: Store) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    needed = kept(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")
    exactly = _texts_of(texts, needed).join(needed, "id")  # sets are larger than their texts, so none is made in vain
    full = kept(exactly.select("id", "text").mapInArrow(_set_maker(width), "id long, shingles binary"), "shingles")

    def side(name: str) -> DataFrame:
        return full.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_comparer(percent), "a long, b long")


def _set_maker(width: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):  # sets are larger than their texts
                part = batch.slice(i, 1000)
                found = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.int64()), pa.array(found, pa.binary())], ["id", "shingles"])
    return make


def _counter(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), width):
                np.add.at(counts, _part(shingles), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["part", "n"])
    return count


def _part(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _rarest(width: int, percent: int, counts: np.ndarray):
    """Lists so many of each set's rarest shingles that similar sets share one, with the number of those from there on."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"), width)):
                size = len(shingles)
                first = shingles[np.lexsort((shingles, counts[_part(shingles)]))][:size * (100 - percent) // 100 + 1]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    np.full(len(first), i, np.int64), np.full(len(first), size, np.int64), size - np.arange(len(first)), first.view(np.int64))],
                    ["id", "size", "left", "shingle"])
    return make


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return compare
