"""Jobs that look for misused DNS: tunnels, beacons, fresh and failing domains.

Each takes ``(spark, folder)`` and reads ``dns_packets``, as the jobs in
``packets`` do; the ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsstats.jobs import packets as P
from dnsstats.operators import clients as CL
from dnsstats.operators import counts as C
from dnsstats.operators.anonymise import anonymised
from dnsstats.operators.related import related_suffixes
from dnsstats.plans import new_domains as ND
from dnsstats.plans import passive_dns as PD
from dnsstats.session import new_work_dir, written
from dnsstats.sources.tables import read_table

_NAME_SQL = "translate(rtrim(dns_qname, '.'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_DOMAIN_SQL = f"array_to_string(string_split({_NAME_SQL}, '.')[-2:], '.')"


def beacon_report(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each client asks for each domain."""
    return CL.beacon_report(read_table(spark, folder, "dns_packets"))


BEACON_REPORT_SQL = f"""WITH contacts AS (
  SELECT DISTINCT src AS client, {_DOMAIN_SQL} AS domain, ts FROM dns_packets
  WHERE NOT dns_qr AND src IS NOT NULL AND dns_qname IS NOT NULL),
gaps AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY client, domain ORDER BY ts)) / 1e6 AS gap FROM contacts)
SELECT client, domain, count(*) AS contacts, min(ts) AS first_seen, max(ts) AS last_seen, avg(gap) AS mean_gap,
       CASE WHEN min(gap) = max(gap) THEN 0.0 ELSE stddev_pop(gap) / avg(gap) END AS variation
FROM gaps GROUP BY client, domain HAVING count(*) >= 3"""


def failed_lookup_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that ask for names that do not exist, and over how many domains."""
    return CL.failed_lookup_clients(read_table(spark, folder, "dns_packets"))


FAILED_LOOKUP_CLIENTS_SQL = f"""WITH answers AS (
  SELECT dst AS client, coalesce(dns_rcode = 3, false) AS bad, {_NAME_SQL} AS name, {_DOMAIN_SQL} AS domain
  FROM dns_packets WHERE dns_qr AND dst IS NOT NULL AND dns_qname IS NOT NULL),
counts AS (SELECT client, domain, count(*) AS n FROM answers WHERE bad GROUP BY ALL),
ent AS ({P._entropy_sql("counts", "client")})
SELECT client, count(*) AS responses, count(*) FILTER (bad) AS failed, count(DISTINCT name) FILTER (bad) AS failed_names,
       count(DISTINCT domain) FILTER (bad) AS failed_domains, any_value(entropy) AS entropy
FROM answers JOIN ent USING (client) GROUP BY client"""


def tunnel_client_report(spark: SparkSession, folder: str, k: int = P.K, n: int = P.TOP) -> DataFrame:
    """Who asked for names under the suffixes with the most varied names, and how much those carry."""
    top = written(P.top_suffixes(spark, folder, k, n), "top-suffixes")
    return CL.tunnel_clients(read_table(spark, folder, "dns_packets"), top, k)


TUNNEL_CLIENT_REPORT_SQL = f"""WITH top AS ({P.TOP_SUFFIXES_SQL}), {P._ELIGIBLE_SQL},
hits AS (SELECT rank, suffix, CASE WHEN dns_qr THEN dst WHEN NOT dns_qr THEN src END AS client, fqdn, ts
         FROM eligible JOIN top USING (suffix)),
names AS (SELECT rank, suffix, client, fqdn, count(*) AS n, min(ts) AS first, max(ts) AS last FROM hits GROUP BY ALL)
SELECT rank, suffix, client, CAST(sum(n) AS BIGINT) AS packets, count(*) AS names,
       CAST(sum(length(replace(fqdn[:length(fqdn) - length(suffix)], '.', ''))) AS BIGINT) AS payload_chars,
       min(first) AS first_seen, max(last) AS last_seen
FROM names GROUP BY ALL"""


def new_domains_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each day's domains that no earlier day had; the known ones are stored at ``root``."""
    root = root or new_work_dir(spark, "new-domains")
    ND.record_new_domains(read_table(spark, folder, "dns_packets"), root)
    return ND.new_domains(spark, root)


NEW_DOMAINS_DAILY_SQL = f"""WITH named AS (
  SELECT CAST(ts AS DATE) AS day, {_NAME_SQL} AS name, {_DOMAIN_SQL} AS domain, ts FROM dns_packets
  WHERE contains(rtrim(dns_qname, '.'), '.')),
fresh AS (SELECT * FROM named QUALIFY day = min(day) OVER (PARTITION BY domain)),
counts AS (SELECT day, domain, name, count(*) AS n FROM fresh GROUP BY ALL),
ent AS ({P._entropy_sql("counts", "day, domain")})
SELECT day, domain, first_seen, packets, names, entropy
FROM ent JOIN (SELECT domain, min(ts) AS first_seen FROM fresh GROUP BY domain) USING (domain)
WHERE day > (SELECT min(day) FROM named)"""


def passive_dns_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Which names led to which data, from a store built at ``root``."""
    root = root or new_work_dir(spark, "passive-dns")
    PD.add_responses(read_table(spark, folder, "dns_packets"), root)
    return PD.passive_dns(spark, root)


_RECORD_SQL = r"'(?s)\A(.+?) [0-9]+ IN (\S+) (.+)\z'"
PASSIVE_DNS_BUILD_SQL = f"""WITH answers AS (
  SELECT DISTINCT packet_id, ts, unnest(dns_answer) AS answer FROM dns_packets WHERE dns_qr),
records AS (SELECT DISTINCT packet_id, ts,
  translate(regexp_extract(answer, {_RECORD_SQL}, 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS rrname,
  regexp_extract(answer, {_RECORD_SQL}, 2) AS rrtype, regexp_extract(answer, {_RECORD_SQL}, 3) AS rdata
  FROM answers WHERE regexp_matches(answer, {_RECORD_SQL}))
SELECT rrname, rrtype, rdata, count(*) AS responses, min(ts) AS first_seen, max(ts) AS last_seen
FROM records GROUP BY ALL"""


def related_suspect_suffixes(spark: SparkSession, folder: str, k: int = P.K, n: int = P.TOP) -> DataFrame:
    """How closely shared clients tie each suffix to those with the most varied names."""
    packets = read_table(spark, folder, "dns_packets")
    links = C.eligible(packets, k, keep=["dns_qr", "src", "dst"]).select("suffix", CL.client().alias("client"))
    return related_suffixes(links, P.top_suffixes(spark, folder, k, n))


# Each step halves what is missing, so 50 of them are exact.
RELATED_SUSPECT_SUFFIXES_SQL = f"""WITH RECURSIVE top AS ({P.TOP_SUFFIXES_SQL}), {P._ELIGIBLE_SQL},
pairs AS (SELECT DISTINCT suffix, CASE WHEN dns_qr THEN dst WHEN NOT dns_qr THEN src END AS client FROM eligible),
links AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY suffix) AS clients, count(*) OVER (PARTITION BY client) AS suffixes
  FROM pairs WHERE client IS NOT NULL),
starts AS MATERIALIZED (
  SELECT suffix, suspect, clients, CASE WHEN suspect THEN 1 / sum(suspect::INT) OVER () ELSE 0 END AS start
  FROM (SELECT DISTINCT suffix, clients, suffix IN (SELECT suffix FROM top) AS suspect FROM links)),
walk AS (
  SELECT 0 AS step, suffix, CAST(start AS DOUBLE) AS score FROM starts
  UNION ALL
  SELECT step + 1, suffix, 0.5 * any_value(start) + 0.5 * sum(weight / suffixes)
  FROM (SELECT step, client, sum(score / clients) AS weight FROM walk JOIN links USING (suffix) WHERE step < 50 GROUP BY ALL)
  JOIN links USING (client) JOIN starts USING (suffix) GROUP BY step, suffix)
SELECT suffix, suspect, clients, score FROM walk JOIN starts USING (suffix) WHERE step = 50"""


ANONYMISATION_KEY_SETTING = "spark.dnsstats.anonymisationKey"
SHARED_COLUMNS = ["packet_id", "sensor_id", "ts", "protocol", "src", "dst", "src_port", "dst_port", "dns_qr", "dns_qtype", "dns_qname"]


def anonymised_packets(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Packets to share with outsiders, under ``key``, the session's key or else a random one."""
    packets = read_table(spark, folder, "dns_packets").select(SHARED_COLUMNS)
    return anonymised(packets, key or spark.conf.get(ANONYMISATION_KEY_SETTING, None))
