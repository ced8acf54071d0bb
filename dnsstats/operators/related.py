"""Finding further domains of infected machines through the clients they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.session import written

# Half of every score comes from the suspects, half from suffixes of the same clients.
SHARED = 0.5
CLOSE_ENOUGH = 1e-13  # most that all scores together may be off


def related_suffixes(links: DataFrame, suspects: DataFrame) -> DataFrame:
    """How closely shared clients tie each suffix to the ``suspects`` (``suffix``).

    ``links`` has ``suffix`` and ``client``; repeated links add nothing and a
    null client links nothing.  Returns ``suffix, suspect, clients, score``.
    Think of a visitor who starts at a random suspect and, half of the time,
    goes on to a random client of the suffix and from there to a random suffix of
    the client: the score is the share of visits that end at a suffix.

    The scores solve a linear system whose eigenvalues lie between a half and
    one.  Chebyshev iteration uses that: each round divides the error by
    nearly 6, where repeating the definition would halve it.  A round joins
    the links twice and keeps one row per suffix.  What is left of the system's
    right side bounds the error, so the rounds stop by themselves.
    """
    pairs = written(links.where("suffix is not null and client is not null").select("suffix", "client").distinct(), "suffix-clients")
    listed = suspects.select("suffix").distinct().withColumn("suspect", F.lit(True))
    suffixes = written(
        pairs.groupBy("suffix").agg(F.count(F.lit(1)).alias("clients")).join(listed, "suffix", "left").fillna(False, ["suspect"]),
        "linked-suffixes",
    )
    starts = suffixes.where("suspect").count()
    start = F.when(F.col("suspect"), F.lit(1 - SHARED) / max(starts, 1)).otherwise(F.lit(0.0))
    middle, radius = 1 - SHARED / 2, SHARED / 2
    table = suffixes.select("*", F.lit(0.0).alias("score"), start.alias("missing"), (start / middle).alias("step"))
    left, damping = (1 - SHARED if starts else 0.0), radius / middle
    while (1 - SHARED) * CLOSE_ENOUGH < left:
        weights = pairs.join(table.select("suffix", (F.col("step") / F.col("clients")).alias("part")), "suffix")
        weights = weights.groupBy("client").agg((F.sum("part") / F.count(F.lit(1))).alias("weight"))
        passed = pairs.join(weights, "client").groupBy("suffix").agg(F.sum("weight").alias("passed"))
        damping, before = 1 / (2 * middle / radius - damping), damping
        missing = F.col("missing") - F.col("step") + SHARED * F.col("passed")
        table = written(
            table.join(passed, "suffix").select(
                *suffixes.columns, (F.col("score") + F.col("step")).alias("score"), missing.alias("missing"),
                (damping * before * F.col("step") + 2 * damping / radius * missing).alias("step"),
            ),
            "suffix-scores",
        )
        left = table.agg(F.sum(F.abs("missing"))).first()[0]
    return table.select("suffix", "suspect", "clients", F.greatest("score", F.lit(0.0)).alias("score"))
