"""Entropy expressions.

For counts ``n`` with total ``N = sum(n)`` the Shannon entropy in bits is
``H = -sum (n/N) log2(n/N)``.  It equals ``log2(N) - sum(n log2 n) / N``,
which needs only sums over the group: one partial-and-final hash
aggregation, with no join back to the group total and no window.  That is
what keeps a hot suffix or name from landing on a single task.

A group with a single count has entropy exactly ``0.0``; without that guard
the rewritten form leaves rounding noise, sometimes negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsstats.functions._util import as_column


def entropy_from_sums(groups, total, sum_nlogn) -> Column:
    """Entropy from the three sums that describe a count distribution:
    the number of non-zero counts, their total and ``sum(n log2 n)``.

    Also used where those sums are maintained incrementally.
    """
    g = as_column(groups)
    t = as_column(total).cast("double")
    s = as_column(sum_nlogn)
    h = F.log2(t) - s / t
    return (
        F.when((g <= F.lit(1)) | (t <= F.lit(0.0)), F.lit(0.0))
        .otherwise(F.greatest(h, F.lit(0.0)))
    )


def entropy_of(n) -> Column:
    """Aggregate: the entropy, in bits, of the counts in column ``n``.

    Each row of the group is one outcome's count (for example one distinct
    name and its packets).  Rows with a null or zero count are ignored.
    """
    c = as_column(n)
    positive = F.when(c > F.lit(0), c)
    as_double = positive.cast("double")
    return entropy_from_sums(
        F.count(positive), F.coalesce(F.sum(positive), F.lit(0)), F.sum(as_double * F.log2(as_double))
    )


def entropy_term(n, total) -> Column:
    """``-(n/N) log2(n/N)``: one outcome's share of the entropy.

    ``0.0`` (never ``-0.0``) when the outcome is the whole total, and when
    either count is zero.
    """
    nn = as_column(n).cast("double")
    tt = as_column(total).cast("double")
    p = nn / tt
    return (
        F.when((nn <= F.lit(0.0)) | (tt <= F.lit(0.0)) | (nn >= tt), F.lit(0.0))
        .otherwise(-p * F.log2(p))
    )
