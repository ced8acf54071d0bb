"""Finding machine-made domains by how unlike ordinary ones they read.

Ordinary domains teach how characters follow one another; a domain whose
characters are better explained by chance is likely to be generated, as those
are that malware tries in turn to reach its control server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.session import written

SYMBOLS = 38  # letters, digits, hyphen and the end of the name: what chance draws from
# How many sightings the shorter context's estimate is worth against the counts of the longer one.
PRIOR_ALONE, PRIOR_AFTER_ONE, PRIOR_AFTER_TWO = 1, 5, 2
LEAST_BITS = 6.0


def _grams() -> Column:
    """Each character of a domain's first label, and its end, with the two before."""
    text = F.concat(F.lit("^^"), F.substring_index("domain", ".", 1), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))


def character_model(domains: DataFrame) -> DataFrame:
    """``gram`` and ``bits``: how much better chance explains its last character than the model.

    ``domains`` has one row per ``domain`` with its number of ``clients``.  It
    teaches with the logarithm of that number, so one that a single client
    asked for teaches nothing.
    """
    seen = domains.select(F.explode(_grams()).alias("gram"), F.log2("clients").alias("weight")).groupBy("gram").agg(F.sum("weight").alias("n"))
    seen = written(seen, "character-grams")
    total = seen.agg(F.sum("n")).first()[0] or 0.0
    second, third = F.substring("gram", 2, 1), F.substring("gram", 3, 1)

    def known(*key: Column) -> Column:
        return F.sum("n").over(Window.partitionBy(*key))

    alone = (known(third) + PRIOR_ALONE) / (total + PRIOR_ALONE * SYMBOLS)
    after_one = (known(second, third) + PRIOR_AFTER_ONE * alone) / (known(second) + PRIOR_AFTER_ONE)
    after_two = (F.col("n") + PRIOR_AFTER_TWO * after_one) / (known(F.substring("gram", 1, 2)) + PRIOR_AFTER_TWO)
    return seen.select("gram", (-F.log2(after_two * SYMBOLS)).alias("bits"))


def generated_domains(lookups: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """The clients and domains among ``lookups`` (``client, domain, ts``) whose domain reads as random.

    Returns ``client, domain, queries, first_seen, score``.  ``score`` is the
    evidence in bits that chance, not the model of ordinary domains, put the
    characters together; it grows with the length of the name.
    """
    pairs = lookups.where("client is not null and domain is not null").groupBy("client", "domain")
    pairs = written(pairs.agg(F.count(F.lit(1)).alias("queries"), F.min("ts").alias("first_seen")), "client-domains")
    domains = written(pairs.groupBy("domain").agg(F.count(F.lit(1)).alias("clients")), "domains")
    model = written(character_model(domains), "character-model")
    scores = domains.select("domain", F.explode(_grams()).alias("gram")).join(model, "gram").groupBy("domain").agg(F.sum("bits").alias("score"))
    # Popular domains are hardly ever among these, so their many clients need not be gathered to find that out.
    random = written(scores.where(F.col("score") >= least_bits), "random-domains")
    return pairs.join(random, "domain").select("client", "domain", "queries", "first_seen", "score")
