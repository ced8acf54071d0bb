"""Quality rules: fixed limits, then robust outliers per language and source.

Each document's text gives a short vector of statistics.  For each language
and source a minimum-covariance-determinant estimate finds the centre and
spread of the ordinary documents, ignoring the odd ones, and a document far
from them by Mahalanobis distance is rejected.

Everything is built-in Spark expressions.  Texts are read once for the
statistics; the estimate works on one narrow row per document and keeps only
sums per group, so a source with a third of all documents is no hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.llm.tables import by_sorting, matched, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("x0", "x1", "x2", "x3")
# Smallest standard deviation of each feature: most documents have no symbol
# or repeated line at all, and a spread of zero would reject any that has one.
LEAST_SPREAD = (0.08, 0.08, 0.08, 0.08)


def text_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts over the whole text.

    ``n_words`` words (runs without white space), ``word_chars`` code points
    in them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines
    that hold a word and equal an earlier line, ``n_repeat_words`` words in a
    three-word window found more than once in the text.  A null or empty text
    has zeros.  An existing column named ``into`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, WHITE_SPACE), "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.withColumn(into, F.struct(words.alias("words"), lines.alias("lines")))
    w = F.col(into)["words"]
    windows = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
    )
    lines = F.col(into)["lines"]
    second = first.withColumn(
        into,
        F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.sort_array(windows).alias("windows"),
        ),
    )
    s = F.col(into)["windows"]
    repeated = F.filter(
        F.transform(s, lambda x, k: F.when((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
        lambda i: i.isNotNull(),
    )
    third = second.withColumn(into, F.col(into).withField("starts", F.sort_array(repeated)))
    p = F.col(into)["starts"]
    covered = F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3))).cast("long")),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    counts = [F.col(into)[name].alias(name) for name in STATISTICS[:-1]]
    return third.withColumn(into, F.struct(*counts, covered.alias("n_repeat_words")))


def base_failed(stats: Column, least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """Whether a text is too short or mostly made of repeated word windows."""
    return (stats["n_words"] < least_words) | (stats["n_repeat_words"] > most_repeated * stats["n_words"])


def features(stats: Column) -> list[Column]:
    """The statistics as rates, transformed so that ordinary texts spread evenly."""
    n = F.greatest(stats["n_words"], F.lit(1))
    return [
        F.log((stats["word_chars"] + 1) / n),
        F.sqrt(stats["n_symbols"] / n),
        F.sqrt(stats["n_dup_lines"] / n),
        F.sqrt(stats["n_repeat_words"] / n),
    ]


def robust_estimates(vectors: DataFrame, groups: list[str], share: float = 0.75, steps: int = 4) -> DataFrame:
    """Centre and Cholesky factor of each group's minimum-covariance-determinant estimate.

    ``vectors`` holds the group columns and ``x0`` to ``x3``.  The search
    starts from the ``share`` of rows nearest to the coordinate-wise median,
    then repeatedly re-estimates from the ``share`` nearest to the last
    estimate; the determinant never grows from step to step.  The covariance
    is scaled to be right for normally distributed rows.
    """
    medians = vectors.groupBy(*groups).agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[F.lit(1.0 if i == j else 0.0).alias(f"l{i}{j}") for i in range(4) for j in range(i + 1)],
    )
    fit = saved(medians, "estimates")
    for _ in range(steps):
        near = with_distance(vectors, fit, groups)
        limits = saved(near.groupBy(*groups).agg(F.percentile_approx("distance", share, 1000).alias("limit")), "limits")
        inside = matched(near, limits, groups).where(F.col("distance") <= F.col("limit"))
        moments = inside.groupBy(*groups).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in range(4) for j in range(i + 1)],
        )
        fit = saved(cholesky(moments, groups, consistency(share)), "estimates")
    return fit


def consistency(share: float) -> float:
    """The factor that makes the covariance of the nearest ``share`` of four
    normal variables equal to the full covariance: share / P(chi2(6) <= q),
    with q the chi2(4) quantile of ``share``."""
    from math import exp

    low, high = 0.0, 100.0
    for _ in range(80):
        q = (low + high) / 2
        low, high = (q, high) if 1 - exp(-q / 2) * (1 + q / 2) < share else (low, q)
    return share / (1 - exp(-q / 2) * (1 + q / 2 + q * q / 8))


def cholesky(moments: DataFrame, groups: list[str], scale: float) -> DataFrame:
    """The lower Cholesky factor of each group's scaled covariance, with the
    least spread added to its diagonal."""
    factor: dict[tuple[int, int], Column] = {}
    table = moments
    for i in range(4):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * scale + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            rest = reduce(lambda a, k: a - factor[i, k] * factor[j, k], range(j), rest)
            table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j])
            factor[i, j] = F.col(f"l{i}{j}")
    return table.select(*groups, *[f"m{i}" for i in range(4)], *[f"l{i}{j}" for i in range(4) for j in range(i + 1)])


def with_distance(vectors: DataFrame, fit: DataFrame, groups: list[str]) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance from their group's centre."""
    table, solved = matched(vectors, fit, groups), []
    for i, x in enumerate(FEATURES):
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * solved[k], range(i), F.col(x) - F.col(f"m{i}"))
        table = table.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
        solved.append(F.col(f"y{i}"))
    distance = reduce(lambda a, y: a + y * y, solved, F.lit(0.0))
    return table.withColumn("distance", distance).select(*vectors.columns, "distance")


def judged(
    docs: DataFrame, measured: DataFrame, least_group: int = 100, furthest: float = 33.4
) -> DataFrame:
    """``docs`` (``lang``, ``source``, ``stats``) with ``base_failed``, ``distance`` and ``kept``.

    ``measured`` holds the rows to learn from, with the same three columns;
    those that fail the base rules are left out.  A source with fewer than
    ``least_group`` such rows in a language is estimated together with that
    language's other small sources.  If these are still fewer, or the source
    was never seen, the estimate over all languages and sources decides.
    ``furthest`` is the largest squared distance kept (33.4 leaves out one in
    a million rows of a normal distribution).  Null languages and sources are
    groups of their own.
    """
    passed = measured.where(~base_failed(F.col("stats")))
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.sum(F.when(F.col("n") < least_group, F.col("n"))).over(Window.partitionBy("lang"))
    pool = F.when(F.col("n") >= least_group, 0).when(small >= least_group, 1).otherwise(2)
    pools = saved(sizes.select("lang", "source", pool.alias("pool")), "pools")

    def grouped(rows: DataFrame, pool: Column) -> DataFrame:
        """``rows`` by source (pool 0), by language (1) or all together (2)."""
        return rows.withColumns(
            {
                "group_lang": F.when(pool < 2, F.col("lang")),
                "group_source": F.when(pool < 1, F.col("source")),
                "group_pool": pool,
            }
            | dict(zip(FEATURES, features(F.col("stats")), strict=True))
        )

    def in_own_pool(rows: DataFrame) -> DataFrame:
        return grouped(matched(rows, pools, ["lang", "source"]), F.coalesce("pool", F.lit(2))).drop("pool")

    groups = ["group_lang", "group_source", "group_pool"]
    learn = passed.select("lang", "source", "stats")
    near = in_own_pool(learn).where("group_pool < 2")
    fit = robust_estimates(near.unionByName(grouped(learn, F.lit(2))).select(*groups, *FEATURES), groups)
    table = with_distance(in_own_pool(docs), fit, groups)
    failed = base_failed(F.col("stats"))
    return table.withColumns(
        {"base_failed": failed, "kept": ~failed & F.coalesce(F.col("distance") <= furthest, F.lit(True))}
    ).drop(*groups, *FEATURES)


def document_quality(docs: DataFrame) -> DataFrame:
    """One verdict row per row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``)."""
    narrow = docs.select("doc_id", "lang", "source", "text")
    measured = saved(text_statistics(narrow).drop("text"), "text-statistics")
    return judged(measured, measured).select("doc_id", "stats.*", "base_failed", "kept", "distance", "lang", "source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns.

    Rows equal in language, source and text share a verdict; they are matched by a 64-bit hash of the three.
    """
    key = F.xxhash64("lang", "source", "text").alias("content")
    rows = docs.select(key, "lang", "source", "text")
    measured = saved(text_statistics(rows).drop("text"), "text-statistics")
    rejected = saved(judged(measured, measured).where("not kept").select("content").distinct(), "rejected-documents")
    packed = docs.select(key, F.struct("*").alias("row"))
    return packed.join(by_sorting(rejected), "content", "left_anti").select("row.*")
