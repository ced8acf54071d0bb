"""Finding clients that ask for much the same rare domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.session import written

BANDS, BAND_HASHES = 20, 2


def similar_clients(
    lookups: DataFrame, rare_share: float = 0.01, least_domains: int = 3, least_similarity: float = 0.5
) -> DataFrame:
    """Pairs of clients whose sets of rare domains overlap by ``least_similarity`` or more.

    ``lookups`` has ``client`` and ``domain``.  A domain is rare if at most
    ``rare_share`` of all clients ask for it; clients with fewer than
    ``least_domains`` of them are left out.  Returns ``client_a, client_b,
    shared, similarity``, the latter as shared domains over all of both.

    Clients are compared only if they agree in one of ``BANDS`` bands of
    min-hashes.  At a similarity of one half 997 of 1000 pairs do, and more of
    those more alike.  Their domains are then counted exactly.
    """
    pairs = written(lookups.where("client is not null and domain is not null").select("client", "domain").distinct(), "client-domains")
    everyone = pairs.agg(F.count_distinct("client")).first()[0]
    # Few domains can be common, so these are taken out rather than the rare ones looked up.
    common = pairs.groupBy("domain").agg(F.count(F.lit(1)).alias("clients")).where(F.col("clients") > rare_share * everyone)
    held = written(pairs.join(written(common.select("domain"), "common-domains"), "domain", "left_anti"), "rare-domains")

    numbers = written(held.select("domain").distinct().withColumn("number", F.monotonically_increasing_id()), "domain-numbers")

    hashes = [F.min(F.xxhash64(F.lit(i), "domain")).alias(f"h{i}") for i in range(BANDS * BAND_HASHES)]
    signed = held.join(numbers, "domain").groupBy("client").agg(F.collect_list("number").alias("domains"), *hashes)
    bands = [F.xxhash64(F.lit(b), *[f"h{b * BAND_HASHES + i}" for i in range(BAND_HASHES)]) for b in range(BANDS)]
    signed = signed.where(F.size("domains") >= least_domains).select("client", "domains", F.array_distinct(F.array(*bands)).alias("bands"))
    return alike(written(signed, "client-bands"), least_similarity)


def alike(signed: DataFrame, least_similarity: float) -> DataFrame:
    """Pairs of clients that agree in one of their ``bands`` and whose ``domains`` overlap enough.

    Each client brings its domains along to every band, so what is shuffled
    grows with the clients' domains, not with the number of pairs that meet.
    A pair is counted in the first band it agrees in.
    """
    each = signed.select("*", F.explode("bands").alias("band"))
    a, b = (each.withColumnsRenamed({c: f"{c}_{s}" for c in signed.columns}) for s in "ab")
    sizes = F.size("domains_a"), F.size("domains_b")
    met = a.join(b.hint("merge"), "band").where("client_a < client_b").where(
        F.least(*sizes) >= least_similarity * F.greatest(*sizes)
    )
    first = met.where(F.col("band") == F.array_intersect("bands_a", "bands_b")[0])
    counted = first.select("client_a", "client_b", F.size(F.array_intersect("domains_a", "domains_b")).cast("long").alias("shared"), sum(sizes).alias("sizes"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return counted.select("client_a", "client_b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= least_similarity)
