"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A target above the source's own
size first takes whole copies of every document; the rest is a sample of
fixed size, drawn by ranking documents by their random odds divided by the
odds of inclusion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.llm.tables import by_sorting, matched, saved

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 20_000  # documents whose running total one window partition computes


def word_count(text: Column) -> Column:
    """Words (runs without white space) in the whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with each source's ``target``.

    Sources in code point order, null last, take the ``weights`` in turn,
    repeating, and divide ``share`` times the total size by them.  No target
    is above ``most_copies`` times its source's size; what that cuts off is
    divided among the other sources by weight.  With sources ordered by
    capacity per weight, the common level of the uncapped ones is the highest
    level reached when the sources before have been filled, so one pass over
    the few source rows settles all rounds of redistribution.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    table = table.withColumn("capacity", F.col("source_size") * float(most_copies))
    ready = Window.orderBy(F.col("capacity") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = ready.rowsBetween(Window.unboundedPreceding, -1), ready.rowsBetween(0, Window.unboundedFollowing)
    everything = ready.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("capacity"), F.col("weight") * F.max("level").over(everything))
    return table.withColumn("target", target).select(*sources.columns, "target")


def fill(units: DataFrame) -> DataFrame:
    """``units`` with ``taken_now``: whether a row still fits into its source's ``wanted`` words.

    Rows are taken in order of ``place``, a number in (0, 1) spread about evenly
    over a source's ``units``.  Running totals are computed in ranges of places, so a source
    with most of the rows is spread over many tasks.
    """
    ranges = F.ceil(F.col("source_units") / ROWS_PER_RANGE)
    table = units.withColumn("range", F.least((F.col("place") * ranges).cast("long"), ranges - 1))
    totals = table.groupBy("source", "range").agg(F.sum("words").alias("range_words"))
    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source", "range", F.coalesce(F.sum("range_words").over(by_source), F.lit(0)).alias("earlier"))
    table = matched(table, saved(totals, "range-totals"), ["source", "range"])
    in_range = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size")
    running = F.coalesce(F.sum("words").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.col("earlier") + running + F.col("words") <= F.col("wanted")
    return table.withColumn("taken_now", taken).drop("range", "earlier")


def mixed(docs: DataFrame, seed: int = 42, preference: float = 0.5, **targets) -> DataFrame:
    """How many copies of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per different
    (``source``, ``doc_id``, ``size``) with ``source_size``, ``target`` and
    ``copies``.  Equal rows share one decision.  The same input and ``seed``
    give the same mix.  A source without words has target zero.

    Within a source a document's odds of a further copy are proportional to its
    words to the power of ``preference``: long documents are likelier to be
    taken, and 0 treats all alike.  A document too long for what its source
    still lacks is passed over, and filling goes on until none is left that fits.
    """
    sized = docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))
    units = saved(sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")), "document-sizes")
    odds = F.pow(F.greatest("size", F.lit(1)), F.lit(float(preference)))
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("source_units"),
        F.exp(F.avg(F.log(odds))).alias("usual_odds"),
    )
    aims = saved(source_targets(sources, **targets), "source-targets")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # expected copies of a document
    # Sums in floating point can miss a whole number of copies by a hair.
    certain = F.floor(each + 1e-9)
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(2**52)) + 0.5) / 2**52
    # The odds of inclusion are these times a factor that depends on the target.  All
    # documents of a source share it, so it leaves their order as it is.
    rank = (draw / (1 - draw)) / (odds / F.col("usual_odds"))
    table = (
        matched(units, aims, ["source"])
        .withColumns({"copies": certain, "words": F.col("size") * F.col("rows"), "place": rank / (1 + rank)})
        .withColumn("wanted", F.col("target") - F.col("copies") * F.col("source_size"))
        .drop("usual_odds")
    )
    fits = F.col("words").between(1, F.col("wanted"))
    done, rest = table.where(~fits).select(*RESULT), table.where(fits)
    while not rest.isEmpty():
        tried = saved(fill(rest), "filled")
        chosen = tried.where("taken_now")
        got = saved(chosen.groupBy("source").agg(F.sum("words").alias("got")), "filled-words")
        left = matched(tried.where("not taken_now").drop("taken_now"), got, ["source"])
        left = left.withColumn("wanted", F.col("wanted") - F.coalesce("got", F.lit(0))).drop("got")
        done = done.unionByName(chosen.withColumn("copies", F.col("copies") + 1).select(*RESULT))
        done, rest = done.unionByName(left.where(~fits).select(*RESULT)), left.where(fits)
    return done


RESULT = ["source", "doc_id", "size", "rows", "source_size", "target", "copies"]


def document_mix(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    mix = mixed(docs)
    one_each = mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("row", "rows")
    return one_each.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source"
    )


def take_mix(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each with its number of ``copies``."""
    plan = mixed(docs).where("copies > 0").select("source", "doc_id", "size", F.col("copies").cast("int").alias("mix_copies"))
    packed = docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"))
    chosen = matched(packed, by_sorting(plan), ["source", "doc_id", "size"], "inner")
    return chosen.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != copies], F.col("mix_copies").alias(copies))
