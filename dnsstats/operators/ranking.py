"""Top-k rankings.

Entropies computed in different summation orders differ in the last bits,
so two suffixes with the same name distribution could swap places at
random.  Rankings therefore order by the score rounded to ``TIE_DIGITS``
decimals, then by the tie-break key ascending (binary string order), and
report the unrounded score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Decimal places kept when comparing scores for ranking and thresholds.
TIE_DIGITS = 9


def rank_key(score) -> Column:
    """The score as compared for ranking: rounded to ``TIE_DIGITS`` places."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c, TIE_DIGITS)


def top_n(
    df: DataFrame,
    n: int = 10,
    score: str = "entropy",
    key: str | Sequence[str] = "suffix",
    by: Sequence[str] = (),
    descending: bool = True,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The ``n`` rows of highest (or lowest) ``score``, ties by ``key`` ascending.

    Without ``by`` this plans as a ``TakeOrderedAndProject``: each task keeps
    its own best ``n`` and only those reach the final merge.  With ``by`` it
    is a ranking window whose limit Spark applies per task before the
    shuffle, so a large group is cut to ``n`` rows on each task first.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    keys = [key] if isinstance(key, str) else list(key)
    groups = [by] if isinstance(by, str) else list(by)
    primary = rank_key(score).desc() if descending else rank_key(score).asc()
    order = [primary, *[F.col(c).asc() for c in keys]]
    if groups:
        w = Window.partitionBy(*groups).orderBy(*order)
        ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(n))
    else:
        top = df.orderBy(*order).limit(n)
        ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    ranked = ranked.withColumn("_rank", F.col("_rank").cast("int"))
    if rank_col is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank_col)
