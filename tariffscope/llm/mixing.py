"""Mix sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored

#: Groups into which a source's documents are dealt to number them without one large sort.
CELLS = 2048
_ROUNDS = 24


def shuffled_index(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1, computed for one index at a time.

    Each round pairs every index with a partner and swaps the two or not, as a hash of the
    pair says. So nothing is sorted or stored, and the same key gives the same order again.
    """
    def swap(i: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step, F.lit("pair")), n) + n - i, n)
        swaps = F.pmod(F.xxhash64(key, step, F.greatest(i, partner)), F.lit(2)) == 1
        return F.when(swaps, partner).otherwise(i)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def target_sizes(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size, weight)``.

    The targets share the sum of all sizes by weight. None exceeds ``most_repeats`` times its
    source's size; what is over is shared again by weight among the others. Sources are
    taken by the level at which they reach that limit, so the common level can be solved for
    directly. The table has one row per source.
    """
    limit = F.col("source_size") * most_repeats
    by_level = Window.orderBy(F.col("level"), F.col("source"))
    earlier, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    ranked = sizes.withColumn("level", limit / F.col("weight")).withColumn("share", left / weights)
    # The first source that doesn't reach its limit sets the level for all that follow.
    free = F.when(F.col("share") <= F.col("level"), F.struct("level", "source", "share"))
    common = F.min(free).over(everything)["share"]
    return ranked.withColumn("target", F.least(limit.cast("double"), common * F.col("weight"))).drop("level", "share")


def plan_mix(docs: DataFrame, words: Column, weights: tuple[int, ...] = (1, 2, 3), block: int = 128, shard_blocks: int = 4096,
             most_repeats: int = 3, seed: int = 17, id_col: str = "doc_id", source_col: str = "source"
             ) -> tuple[DataFrame, DataFrame]:
    """Plan which blocks of which documents make up the mix; return ``(spans, draws)``.

    ``words`` counts a row's words. ``weights`` go to the sources in order of their names,
    null last, repeating. The documents of a source, in pseudorandom order, form one long
    stream that is cut into blocks of ``block`` words.

    ``spans`` has a row per row of ``docs``: ``(id, size, source, source_size, target, stream, start)``,
    where ``start`` is the place of its first word in the stream of its source. ``draws``
    has a row per slot of the mix: ``(shard, slot, stream, block, copy)``. All slots of the mix are dealt to output shards of
    ``shard_blocks`` slots at random, so a shard's counts of each source are a multinomial draw, given that
    the sources' totals meet their targets. A source's slots go through pseudorandom
    permutations of its blocks, one for each pass: no block comes again before all have come.
    An empty table gives no slots; documents without words take none.
    """
    key = F.xxhash64(F.lit(seed), F.col("id"))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.cast("long").alias("size"))
                  .withColumn("order", key).withColumn("cell", F.pmod("order", F.lit(CELLS))), "mix-sizes")
    names = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights)))]
    streams = names.select("source", "source_size", place.cast("long").alias("stream"), weight.alias("weight"))
    blocks = F.ceil(F.col("source_size") / block)
    draws = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    earlier = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(target_sizes(streams, most_repeats)
                  .withColumn("blocks", blocks.cast("long")).withColumn("draws", F.coalesce(draws, F.lit(0)))
                  .withColumn("first_slot", F.coalesce(F.sum("draws").over(earlier), F.lit(0)))
                  .withColumn("slots", F.sum("draws").over(Window.partitionBy())), "mix-plan")

    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("n"))
    by_cell = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("source", "cell", F.coalesce(F.sum("n").over(by_cell), F.lit(0)).alias("cell_start"))
    in_cell = Window.partitionBy("source", "cell").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.withColumn("in_cell", F.coalesce(F.sum("size").over(in_cell), F.lit(0))).alias("r")
             .join(cells.alias("c"), F.expr("r.source <=> c.source and r.cell = c.cell"))
             .join(plan.alias("p"), F.expr("r.source <=> p.source"))
             .select("r.id", "r.size", "r.source", "p.source_size", "p.target", "p.stream",
                     (F.col("cell_start") + F.col("in_cell")).alias("start")))

    # Few bytes become many slots here, so neither the planner's partitions nor its broadcasts fit.
    group = 1024
    total = plan.agg(F.max("slots")).first()[0] or 0
    parts = total // (1 << 16) + 1
    slots = (plan.where("draws > 0").withColumn("group", F.explode(F.sequence(F.lit(0), F.floor((F.col("draws") - 1) / group))))
             .repartition(parts, "stream", "group")
             .withColumn("n", F.explode(F.sequence(F.col("group") * group, F.least(F.col("draws"), (F.col("group") + 1) * group) - 1))))
    copy = F.floor(F.col("n") / F.col("blocks"))
    place = shuffled_index(F.col("first_slot") + F.col("n"), F.col("slots"), F.lit(seed))
    return spans, slots.select(
        F.floor(place / shard_blocks).alias("shard"), F.pmod(place, F.lit(shard_blocks)).alias("slot"), "stream",
        shuffled_index(F.pmod("n", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "stream", copy)).alias("block"),
        copy.alias("copy"))


def span_blocks(spans: DataFrame, block: int = 128) -> DataFrame:
    """Cut spans at block borders: a row per document and block, with ``[from_word, to_word)`` in the document."""
    cut = spans.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
    return (cut.withColumn("from_word", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
            .withColumn("to_word", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size"))))


def words_taken(spans: DataFrame, draws: DataFrame, block: int = 128) -> DataFrame:
    """Return the spans with ``taken``, the words that the mix takes of each document, repeats counted."""
    times = draws.groupBy("stream", "block").agg(F.count("*").alias("times"))
    keys = ["id", "size", "source", "source_size", "target", "stream", "start"]
    taken = (span_blocks(spans, block).join(times.hint("merge"), ["stream", "block"], "left")
             .groupBy(*keys).agg(F.coalesce(F.sum((F.col("to_word") - F.col("from_word")) * F.col("times")), F.lit(0)).alias("taken")))
    return taken.unionByName(spans.where("size = 0").withColumn("taken", F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, words: Column, block: int = 128, most_repeats: int = 3,
                    id_col: str = "doc_id", text_col: str = "text", **plan) -> DataFrame:
    """The documents as the mix takes them, with all columns of ``docs`` and ``text`` cut to what is taken.

    A document whose blocks are drawn several times comes once for each pass over its
    source. Where a pass takes all of its blocks, its text is unchanged; of other documents
    the words of the drawn blocks remain, joined by spaces. Rows that repeat an id are
    planned as one document and treated alike; rows with a null id or without words are left out.
    """
    once = docs.withColumn("words_", words).where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min("source").alias("source"), F.max("words_").alias("words_"))
    spans, draws = plan_mix(once, F.col("words_"), block=block, most_repeats=most_repeats, id_col=id_col, **plan)
    times = draws.groupBy("stream", "block").agg(F.count("*").alias("times"))
    taken = (span_blocks(spans, block).join(times.hint("merge"), ["stream", "block"])
             .groupBy("id").agg(F.max("size").alias("size_"), F.sort_array(F.collect_list(F.struct("from_word", "to_word", "times"))).alias("pieces_")))
    split = F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def cut(copy: Column, split_: Column) -> Column:
        pieces = F.filter("pieces_", lambda p: p["times"] > copy)
        size = F.aggregate(pieces, F.lit(0).cast("long"), lambda n, p: n + p["to_word"] - p["from_word"])
        parts = F.transform(pieces, lambda p: F.array_join(
            F.slice(split_, (p["from_word"] + 1).cast("int"), (p["to_word"] - p["from_word"]).cast("int")), " "))
        return F.when(size == F.col("size_"), F.col(text_col)).when(size > 0, F.array_join(parts, " "))

    # As the variable of a lambda, the words are split once per text, not once per piece.
    copies = F.transform(F.array(split), lambda w: F.array(*(cut(F.lit(i), w) for i in range(most_repeats))))[0]
    return (docs.join(taken.withColumnRenamed("id", id_col), id_col)
            .withColumn("copy_", F.explode(copies)).where("copy_ is not null")
            .withColumn(text_col, F.col("copy_")).select(*docs.columns))
