"""Benchmark decontamination with a positional inverted index over the corpus."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _NOT_WORD), "")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, distance: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find every place where a document repeats ``window`` consecutive words of a benchmark item, or nearly so.

    Returns one row per row of ``docs``: ``(id, n_words, hits, near_hits)``, where ``hits`` lists
    ``(first, last, item)``: word positions from 0, both inclusive, inside which each word
    belongs to an occurring window. An item of fewer words must occur as a whole; an item
    without words, or a null one, never occurs. Repeated items and rows are allowed.
    ``near_hits`` lists other places in the same form, where all but ``distance`` words of a
    full window lie at most ``distance`` words from where they would in an exact copy.

    Terms are counted first. Only the ``distance + 1`` rarest terms of each window anchor it, as
    a near copy keeps one of them at least. Wherever an anchor occurs in a text, the words around
    it are compared with those around it in the item, in the same pass, so that no more than the
    places where enough words agree is grouped by document. For this, every executor holds the
    anchors of the whole benchmark, at most ``4 * window`` words for each word of it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") > 0).distinct().withColumn("item_key", F.xxhash64("item", "words")), "items")
    item_terms = items.select("item_key", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "term"))
    # Counted before the join: a frequent word is one row a task by then.
    lengths = texts.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    last_start = F.greatest(F.col("n_words") - window, F.lit(0))
    windows = (item_terms.join(lengths, "term")
               .withColumn("start", F.explode(F.sequence(F.least(last_start, F.greatest(F.col("at") - window + 1, F.lit(0))),
                                                         F.least(last_start, F.col("at")))))
               .groupBy("item_key", "start").agg(F.sort_array(F.collect_list(F.struct("n", "at", "term"))).alias("rarest"), F.count("*").alias("present"),
                                                 F.first("n_words").alias("n_words"))
               .where(F.col("present") >= F.when(F.col("n_words") < window, F.col("n_words")).otherwise(window - distance)))  # else too few of its words are in the corpus
    before = F.least("at", F.lit(window - 1))
    n_others = F.size("left") + F.size("right")
    anchors = stored(windows.select("item_key", F.explode(F.slice("rarest", 1, distance + 1)).alias("rarest"))
                     .select("item_key", "rarest.at", "rarest.term").distinct().join(items, "item_key")
                     .select("term", "item", F.reverse(F.slice("words", F.col("at") - before + 1, before)).alias("left"),
                             F.slice("words", F.col("at") + 2, window - 1).alias("right"), F.least(F.size("words"), F.lit(window)).alias("needed"))
                     .withColumn("others", F.array_distinct(F.concat("left", "right")))
                     .withColumn("may_lack", n_others + 1 - F.col("needed") + F.when(F.col("needed") == window, distance).otherwise(0)), "anchors")

    # Rows that share an id may hold different texts, so places belong to both.
    split = texts.select("id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words"))
    start = F.greatest(F.col("position") - F.size("left") - distance, F.lit(0))
    nearby = F.slice("words", start + 1, n_others + 1 + 2 * distance)
    shift = F.greatest(F.col("position") - (window - 1 + distance), F.lit(0))
    places = (split.select("id", "digest", "words", F.posexplode_outer("words").alias("position", "term")).join(F.broadcast(anchors), "term")
              .where(F.size(F.array_except("others", nearby)) <= F.col("may_lack"))
              .select("id", "digest", "item", "left", "right", "needed", "position", F.size("words").alias("n_words"), shift.alias("shift"),
                      F.slice("words", shift + 1, 2 * (window + distance) - 1).alias("context")))
    local = F.col("position") - F.col("shift")

    def run(expected: str, step: int) -> Column:
        """How many of the expected words follow each other from the position."""
        differs = F.transform(expected, lambda word, i: ~F.coalesce(F.get("context", local + (i + 1) * step) == word, F.lit(False)))
        return (F.array_position(F.concat(differs, F.array(F.lit(True))), True) - 1).cast("int")

    def in_place(word: Column, i: Column) -> Column:
        first = local - F.size("left") + i - distance
        low = F.greatest(first, F.lit(0))
        return F.array_contains(F.slice("context", low + 1, F.greatest(first + 2 * distance + 1 - low, F.lit(0))), word).cast("int")

    def first_window(present: Column) -> Column:
        """Where the first window begins that nearly occurs; null if none does."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(present) - window, F.lit(0)))
        enough = F.filter(starts, lambda s: F.aggregate(F.slice(present, s + 1, window), F.lit(0), lambda n, x: n + x) >= window - distance)
        return F.when(F.size(present) >= window, F.get(enough, F.lit(0)))

    expected = F.concat(F.reverse("left"), F.array(F.get("context", local)), F.col("right"))
    # As the variable of a lambda, the words in place are found once, not once per use.
    near_at = F.col("position") - F.size("left") + F.transform(F.array(F.transform(expected, in_place)), first_window)[0]
    runs = places.withColumn("first", F.col("position") - run("left", -1)).withColumn("last", F.col("position") + run("right", 1))
    is_whole = F.col("last") - F.col("first") + 1 >= F.col("needed")
    judged = runs.select("id", "digest", "item", "first", "last", "n_words", is_whole.alias("whole"), F.when(~is_whole, near_at).alias("at"))
    hit = F.when(F.col("whole"), F.struct("first", "last", "item"))
    near_hit = F.when(F.col("at").isNotNull(), F.struct(F.greatest("at", F.lit(0)).alias("first"),
                                                        (F.least(F.col("at") + window, F.col("n_words")) - 1).alias("last"), "item"))
    # Places that are neither are dropped after the grouping: that test would move into the join and have every text copied for each word.
    found = stored(judged.groupBy("id", "digest").agg(F.collect_set(hit).alias("hits"), F.collect_set(near_hit).alias("near_hits"))
                   .where((F.size("hits") > 0) | (F.size("near_hits") > 0)), "places")
    return (split.select("id", "digest", F.size("words").cast("long").alias("n_words")).join(found, ["id", "digest"], "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("hits", F.array()).alias("hits"), F.coalesce("near_hits", F.array()).alias("near_hits")))
