"""Following DNS aliases to the names they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.functions.answers import readable, record_parts
from dnsstats.session import written


def alias_records(packets: DataFrame) -> DataFrame:
    """The CNAME records among the packets' answers: ``name, target, ts``."""
    answers = packets.where("dns_qr").select("ts", F.explode("dns_answer").alias("answer")).where(readable("answer"))
    records = answers.select("ts", record_parts("answer").alias("record")).where("record.rrtype = 'CNAME'")
    return records.select(F.col("record.rrname").alias("name"), F.col("record.rdata").alias("target"), "ts")


def alias_chains(records: DataFrame) -> DataFrame:
    """Where each name of ``records`` (``name, target, ts``) finally leads.

    A name's alias is its latest target, the smallest of several at that time;
    names compare without case and trailing dots.  Returns ``name, alias,
    final_name, hops``; the last two are null for a chain that runs in a circle.

    Every round doubles how far a name has looked ahead, by taking over what
    the name it points at has found.  A round in which no chain ends leaves
    only circles, so the rounds grow with the logarithm of the longest chain.
    """
    latest = F.min(F.struct((-F.unix_micros("ts")).alias("age"), N.folded("target").alias("target")))["target"]
    aliases = records.where("name is not null and target is not null").groupBy(N.folded("name").alias("name")).agg(latest.alias("alias"))
    start = aliases.select("*", F.col("alias").alias("at"), F.lit(1).cast("bigint").alias("hops"), F.lit(False).alias("ended"))
    paths = written(start, "alias-paths")
    running = paths.count()
    while running:
        ahead = paths.select(F.col("name").alias("at"), F.col("at").alias("next"), F.col("hops").alias("more"), F.col("ended").alias("next_ended"))
        looked = paths.where("not ended").join(ahead, "at", "left").select(
            "name", "alias", F.coalesce("next", "at").alias("at"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        paths = written(paths.where("ended").select(looked.columns).unionByName(looked), "alias-paths")
        before, running = running, paths.where("not ended").count()
        if running == before:
            break
    return paths.select(
        "name", "alias", F.when(F.col("ended"), F.col("at")).alias("final_name"), F.when(F.col("ended"), F.col("hops")).alias("hops")
    )
