"""Column expressions over IP address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsstats.functions._util import as_column


def source_prefix(addr) -> Column:
    """The network of an address: ``a.b.c.0/24`` for IPv4, and for IPv6
    its first three groups as ``g1:g2:g3::/48`` (``::`` in the address is
    expanded first, so ``2001:db8::1`` gives ``2001:db8:0::/48``)."""
    c = as_column(addr)
    v4 = F.concat(F.substring_index(c, ".", 3), F.lit(".0/24"))
    empty = F.array().cast("array<string>")
    left = F.substring_index(c, "::", 1)
    right = F.substring_index(c, "::", -1)
    lg = F.when(left == F.lit(""), empty).otherwise(F.split(left, ":"))
    rg = F.when(right == F.lit(""), empty).otherwise(F.split(right, ":"))
    fill = F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - F.size(lg) - F.size(rg), F.lit(0)))
    groups = F.when(F.instr(c, "::") > 0, F.concat(lg, fill, rg)).otherwise(F.split(c, ":"))
    v6 = F.concat(F.array_join(F.slice(groups, 1, 3), ":"), F.lit("::/48"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.instr(c, ":") > 0, v6).otherwise(v4)
