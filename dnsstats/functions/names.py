"""Column expressions over DNS names.

A name is split into labels the way the JVM's ``String.split('.')`` does it:
at every dot, with trailing empty labels dropped.  So ``'a.b..'`` has the
labels ``a, b``, ``'a..b'`` has ``a, '', b``, ``'.a.b'`` has ``'', a, b``, a
name made only of dots has no labels and the empty string has one empty
label.  Nothing is case-folded, trimmed or unescaped.

Every helper returns a built-in Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsstats.functions._util import as_column

# The label separator and the character stripped from the end of a name.
DOT = "."
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical(name) -> Column:
    """The name with every trailing dot removed: its labels joined again.

    ``'www.example.com.'`` gives ``'www.example.com'``; ``'.'`` and ``'..'``
    give the empty string.  Case, white space and inner dots are kept.
    """
    return F.rtrim(as_column(name), F.lit(DOT))


def labels(name) -> Column:
    """The labels of a name, leftmost first, as an ``array<string>``."""
    c = as_column(name)
    stripped = canonical(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\.", -1))
    )


def depth(name) -> Column:
    """The number of labels of a name, computed without building the array.

    One more than the number of dots left after trailing dots are removed;
    a name made only of dots has depth 0 and the empty string depth 1.
    """
    c = as_column(name)
    stripped = canonical(c)
    dots = F.length(stripped) - F.length(F.replace(stripped, F.lit(DOT), F.lit("")))
    return (
        F.when(c == F.lit(""), F.lit(1))
        .when(stripped == F.lit(""), F.lit(0))
        .otherwise(dots + F.lit(1))
        .cast("int")
    )


def suffix_of_canonical(fqdn, k: int) -> Column:
    """The last ``k`` labels of a canonical name joined by dots.

    Only meaningful for names deeper than ``k``; ``k = 0`` gives the empty
    suffix that every name shares.
    """
    k = check_level(k)
    if k == 0:
        return F.lit("")
    return F.substring_index(as_column(fqdn), DOT, -k)


def suffix(name, k: int) -> Column:
    """The level-``k`` domain suffix of a raw name: ``k = 1`` gives ``com``
    for ``www.example.com.``, ``k = 2`` gives ``example.com``."""
    return suffix_of_canonical(canonical(name), k)


def deeper_than(name, k: int) -> Column:
    """True for a non-null name with strictly more than ``k`` labels."""
    k = check_level(k)
    c = as_column(name)
    return c.isNotNull() & (depth(c) > F.lit(k))


def folded(name) -> Column:
    """The canonical name with A-Z in lower case, as name servers compare names."""
    return F.translate(canonical(name), UPPER, LOWER)


def domain(name) -> Column:
    """The last two labels of the folded name (``example.com``), or the whole
    name if it has fewer."""
    return F.substring_index(folded(name), DOT, -2)


def under_a_domain(name) -> Column:
    """True for a name of at least two labels, trailing dots aside."""
    return F.contains(canonical(name), F.lit(DOT))


def label_array_name(label_array) -> Column:
    """A name rebuilt from a label array: the labels joined by dots."""
    return F.array_join(as_column(label_array), DOT)


def label_array_suffix(label_array, k: int) -> Column:
    """The last ``k`` elements of a label array joined by dots."""
    k = check_level(k)
    if k == 0:
        return F.lit("")
    arr = as_column(label_array)
    return F.array_join(F.slice(arr, -k, k), DOT)


def url_host(url) -> Column:
    """The host of a URL, or null when it has none.

    Taken from the authority part, without user and port, whatever characters
    the host or the rest of the URL holds; an IPv6 address keeps its brackets.
    """
    authority = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.regexp_extract(as_column(url), authority, 1), F.lit(""))


def check_level(k) -> int:
    """Validate a suffix level before any data is read."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"suffix level k must be a non-negative integer, got {k!r}")
    if k < 0:
        raise ValueError(f"suffix level k must be non-negative, got {k}")
    return k
