"""What single clients ask for: regular contacts, failed names, tunnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.functions.entropy import entropy_of
from dnsstats.functions.time import HOUR, floor_time
from dnsstats.operators import counts as C

NXDOMAIN = 3  # response code: no such name


def client():
    """The machine that asked: source of a query, destination of a response, null if it is neither."""
    return F.when(F.col("dns_qr"), F.col("dst")).when(~F.col("dns_qr"), F.col("src"))


def beacon_report(packets: DataFrame, least_contacts: int = 3) -> DataFrame:
    """How regularly each client asks for each domain.

    A contact is a distinct ``ts`` of a query; ``mean_gap`` is the mean time
    between contacts in seconds and ``variation`` the gaps' population
    standard deviation divided by it, ``0.0`` for a client that keeps exact
    time.  Pairs with fewer than ``least_contacts`` contacts are left out.

    Contacts are ordered within an hour, and hours by their first and last
    contact, so the contacts of a busy pair are never sorted in one task.
    """
    pair = ["client", "domain"]
    queries = packets.where(~F.col("dns_qr") & F.col("src").isNotNull() & F.col("dns_qname").isNotNull()).select(
        F.col("src").alias("client"), N.domain("dns_qname").alias("domain"), floor_time("ts", HOUR).alias("hour"), "ts"
    )
    within = Window.partitionBy(*pair, "hour").orderBy("ts")
    contacts = queries.withColumn("before", F.lag("ts").over(within)).where("before is null or ts > before")
    hours = contacts.groupBy(*pair, "hour").agg(F.min("ts").alias("ts"), F.max("ts").alias("last"))
    across = hours.withColumn("before", F.lag("last").over(Window.partitionBy(*pair).orderBy("hour")))
    steps = contacts.where("before is not null").select(*pair, "ts", "before").unionByName(across.select(*pair, "ts", "before"))
    gap = (F.unix_micros("ts") - F.unix_micros("before")) / 1_000_000
    reports = steps.withColumn("gap", gap).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.when(F.min("gap") == F.max("gap"), F.lit(0.0)).otherwise(F.stddev_pop("gap")).alias("spread"),
    )
    span = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 1_000_000
    return (
        reports.where(F.col("contacts") >= max(2, least_contacts))
        .withColumn("mean_gap", span / (F.col("contacts") - 1))
        .select(*pair, "contacts", "first_seen", "last_seen", "mean_gap", (F.col("spread") / F.col("mean_gap")).alias("variation"))
    )


def failed_lookup_clients(packets: DataFrame) -> DataFrame:
    """Clients that were told "no such name", and over how many names and domains.

    ``entropy`` is that of the failed responses per domain: high for a client
    that tries many domains about equally often.
    """
    failed = F.coalesce(F.col("dns_rcode") == NXDOMAIN, F.lit(False))
    answers = packets.where(F.col("dns_qr") & F.col("dst").isNotNull() & F.col("dns_qname").isNotNull())
    per_name = answers.groupBy(
        F.col("dst").alias("client"), F.when(failed, N.folded("dns_qname")).alias("name")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_domain = per_name.groupBy("client", N.domain("name").alias("domain")).agg(
        F.sum("n").alias("n"), F.count("name").alias("names")
    )
    known = F.col("domain").isNotNull()
    per_client = per_domain.groupBy("client").agg(
        F.sum("n").alias("responses"),
        F.sum(F.when(known, F.col("n"))).alias("failed"),
        F.sum("names").alias("failed_names"),
        F.count("domain").alias("failed_domains"),
        entropy_of(F.when(known, F.col("n"))).alias("entropy"),
    )
    return per_client.where("failed > 0")


def tunnel_clients(packets: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """Who asked for names under the ranked suffixes ``top`` (``rank, suffix``).

    Per suffix and client: packets, distinct names, the characters those
    names carry left of the suffix (dots aside), and the first and last time.
    ``top`` is a short ranking, read from a table so that Spark knows its size
    and keeps the packets in place.
    """
    suspects = C.eligible(packets, k, keep=["dns_qr", "src", "dst", "ts"]).join(top.select("rank", "suffix"), "suffix")
    group = ["rank", "suffix", "client"]
    per_name = suspects.groupBy("rank", "suffix", client().alias("client"), "fqdn").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    left = F.substring(F.col("fqdn"), F.lit(1), F.length("fqdn") - F.length("suffix"))
    return per_name.groupBy(*group).agg(
        F.sum("n").alias("packets"),
        F.count(F.lit(1)).alias("names"),
        F.sum(F.length(F.replace(left, F.lit("."), F.lit("")))).alias("payload_chars"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
