"""Jobs over a folder of decoded packet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``dns_packets``, and ``sensors``, ``label_lists`` or ``pages``
where noted) and returns a lazy DataFrame.  The ``*_SQL`` constants beside
them state the same results in DuckDB SQL over tables registered under
their own names; the tests compare both.  The SQL uses the textbook entropy
formula ``-sum p log2 p`` rather than the single-aggregation rewrite the jobs
use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E
from dnsstats.operators import temporal as T
from dnsstats.operators import dedup as D
from dnsstats.operators.ranking import top_n
from dnsstats.plans import levels as L
from dnsstats.plans import report as R
from dnsstats.session import new_work_dir
from dnsstats.sources import sinks
from dnsstats.sources.tables import read_table

# Suffix level and ranking length used by the jobs.
K = 2
TOP = 10
TOP_NAMES = 5
DRILLDOWN_THRESHOLD = 3.0
PREVIEW_ROWS = 20


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dns_packets")


# --- SQL building blocks (DuckDB) -------------------------------------------

_DEPTH_SQL = (
    "CASE WHEN dns_qname = '' THEN 1 WHEN rtrim(dns_qname, '.') = '' THEN 0 "
    "ELSE len(string_split(rtrim(dns_qname, '.'), '.')) END"
)

_ELIGIBLE_SQL = f"""eligible AS (
  SELECT *, rtrim(dns_qname, '.') AS fqdn,
         array_to_string(string_split(rtrim(dns_qname, '.'), '.')[-{K}:], '.') AS suffix
  FROM dns_packets
  WHERE dns_qname IS NOT NULL AND ({_DEPTH_SQL}) > {K})"""


def _entropy_sql(counts: str, keys: str) -> str:
    """Textbook entropy per ``keys`` over a CTE ``counts(keys..., n)``."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    select_keys = f"{keys}, " if keys else ""
    return f"""SELECT {select_keys}CAST(sum(n) AS BIGINT) AS packets, CAST(count(*) AS BIGINT) AS names,
         CASE WHEN count(*) <= 1 THEN 0.0 ELSE -sum(p * log2(p)) END AS entropy
  FROM (SELECT *, n / sum(n) OVER ({part}) AS p FROM {counts}) {group}"""


_SUFFIX_ENTROPY_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT suffix, fqdn, count(*) AS n FROM eligible GROUP BY suffix, fqdn),
ent AS ({_entropy_sql("counts", "suffix")})"""


# --- Projections and filters ------------------------------------------------

def qname_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The question name of every packet, nulls included."""
    return _packets(spark, folder).select("dns_qname")


QNAME_PROJECTION_SQL = "SELECT dns_qname FROM dns_packets"


def dns_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Packets that carry a name (empty strings and '.' are names)."""
    return C.dns_names(_packets(spark, folder), keep=["packet_id"])


DNS_FILTER_SQL = "SELECT packet_id, dns_qname FROM dns_packets WHERE dns_qname IS NOT NULL"


def name_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each named packet's labels, leftmost first."""
    p = _packets(spark, folder)
    return p.where(F.col("dns_qname").isNotNull()).select("packet_id", N.labels("dns_qname").alias("labels"))


NAME_LABELS_SQL = """SELECT packet_id,
       CASE WHEN dns_qname = '' THEN [''] WHEN rtrim(dns_qname, '.') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(dns_qname, '.'), '.') END AS labels
FROM dns_packets WHERE dns_qname IS NOT NULL"""


def canonical_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each named packet's name as stored and its canonical form."""
    p = _packets(spark, folder)
    return p.where(F.col("dns_qname").isNotNull()).select(
        "packet_id", "dns_qname", N.canonical("dns_qname").alias("fqdn")
    )


CANONICAL_NAME_SQL = (
    "SELECT packet_id, dns_qname, rtrim(dns_qname, '.') AS fqdn FROM dns_packets WHERE dns_qname IS NOT NULL"
)


def depth_filter(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Packets whose name has strictly more than ``k`` labels."""
    return C.eligible(_packets(spark, folder), k, keep=["packet_id"]).select("packet_id", "dns_qname", "fqdn")


DEPTH_FILTER_SQL = f"WITH {_ELIGIBLE_SQL} SELECT packet_id, dns_qname, fqdn FROM eligible"


def domain_suffix(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each eligible packet's canonical name and level-``k`` suffix."""
    return C.eligible(_packets(spark, folder), k, keep=["packet_id"]).select("packet_id", "fqdn", "suffix")


DOMAIN_SUFFIX_SQL = f"WITH {_ELIGIBLE_SQL} SELECT packet_id, fqdn, suffix FROM eligible"


def name_preview(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` named packets by packet id."""
    named = C.dns_names(_packets(spark, folder), keep=["packet_id"])
    return named.orderBy("packet_id").limit(n)


NAME_PREVIEW_SQL = (
    f"SELECT packet_id, dns_qname FROM dns_packets WHERE dns_qname IS NOT NULL ORDER BY packet_id LIMIT {PREVIEW_ROWS}"
)


def source_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Source address and name of every packet, nulls kept."""
    return C.source_name_pairs(_packets(spark, folder))


SOURCE_NAME_PAIRS_SQL = "SELECT src, dns_qname FROM dns_packets"


# --- Counts ------------------------------------------------------------------

def name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per exact raw name."""
    return C.name_counts(_packets(spark, folder))


NAME_COUNTS_SQL = (
    "SELECT dns_qname, CAST(count(*) AS BIGINT) AS name_count FROM dns_packets "
    "WHERE dns_qname IS NOT NULL GROUP BY dns_qname"
)


def dns_packet_total(spark: SparkSession, folder: str) -> DataFrame:
    """The number of packets that carry a name."""
    return C.packet_total(_packets(spark, folder))


DNS_PACKET_TOTAL_SQL = "SELECT CAST(count(dns_qname) AS BIGINT) AS total_packets FROM dns_packets"


def eligible_name_counts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Packets per canonical name among names deeper than ``k``."""
    return C.eligible_name_counts(_packets(spark, folder), k)


ELIGIBLE_NAME_COUNTS_SQL = (
    f"WITH {_ELIGIBLE_SQL} SELECT fqdn, CAST(count(*) AS BIGINT) AS name_count FROM eligible GROUP BY fqdn"
)


def suffix_counts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Packets per level-``k`` suffix among names deeper than ``k``."""
    return C.suffix_counts(_packets(spark, folder), k)


SUFFIX_COUNTS_SQL = (
    f"WITH {_ELIGIBLE_SQL} SELECT suffix, CAST(count(*) AS BIGINT) AS suffix_count FROM eligible GROUP BY suffix"
)


def distinct_names_per_suffix(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Distinct canonical names and eligible packets per suffix."""
    return C.distinct_names_per_suffix(_packets(spark, folder), k)


DISTINCT_NAMES_PER_SUFFIX_SQL = f"""WITH {_ELIGIBLE_SQL}
SELECT suffix, CAST(count(DISTINCT fqdn) AS BIGINT) AS names, CAST(count(*) AS BIGINT) AS packets
FROM eligible GROUP BY suffix"""


def name_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Named packets and distinct canonical names per label count."""
    return C.name_depth_histogram(_packets(spark, folder))


NAME_DEPTH_HISTOGRAM_SQL = f"""SELECT CAST({_DEPTH_SQL} AS INTEGER) AS depth, CAST(count(*) AS BIGINT) AS packets,
       CAST(count(DISTINCT rtrim(dns_qname, '.')) AS BIGINT) AS names
FROM dns_packets WHERE dns_qname IS NOT NULL GROUP BY 1"""


def source_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per (source, name) pair, nulls as values of their own."""
    return C.source_name_counts(_packets(spark, folder))


SOURCE_NAME_COUNTS_SQL = (
    "SELECT src, dns_qname, CAST(count(*) AS BIGINT) AS pair_count FROM dns_packets GROUP BY src, dns_qname"
)


def top_names_per_suffix(spark: SparkSession, folder: str, k: int = K, m: int = TOP_NAMES) -> DataFrame:
    """Each suffix's ``m`` most frequent canonical names, ties by name."""
    counts = C.name_suffix_counts(_packets(spark, folder), k)
    ranked = top_n(counts, m, score="name_count", key="fqdn", by=["suffix"])
    return ranked.select("suffix", "rank", "fqdn", "name_count")


TOP_NAMES_PER_SUFFIX_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT suffix, fqdn, CAST(count(*) AS BIGINT) AS name_count FROM eligible GROUP BY suffix, fqdn)
SELECT suffix, CAST(rank AS INTEGER) AS rank, fqdn, name_count FROM (
  SELECT *, row_number() OVER (PARTITION BY suffix ORDER BY name_count DESC, fqdn) AS rank FROM counts)
WHERE rank <= {TOP_NAMES}"""


# --- Entropies -----------------------------------------------------------------

def fqdn_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy of the raw-name distribution and the named-packet total."""
    return E.fqdn_entropy(_packets(spark, folder))


FQDN_ENTROPY_SQL = f"""WITH counts AS (SELECT dns_qname, count(*) AS n FROM dns_packets
                WHERE dns_qname IS NOT NULL GROUP BY dns_qname)
SELECT coalesce(packets, 0) AS total_packets, coalesce(entropy, 0.0) AS entropy
FROM ({_entropy_sql("counts", "")})"""


def entropy_term(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw name's term ``-p log2 p`` of the global entropy."""
    return E.entropy_terms(_packets(spark, folder))


ENTROPY_TERM_SQL = """WITH counts AS (SELECT dns_qname, CAST(count(*) AS BIGINT) AS name_count FROM dns_packets
                WHERE dns_qname IS NOT NULL GROUP BY dns_qname),
tot AS (SELECT sum(name_count) AS t FROM counts)
SELECT dns_qname, name_count,
       CASE WHEN name_count = t THEN 0.0 ELSE -(name_count / t) * log2(name_count / t) END AS term
FROM counts, tot"""


def conditional_entropy(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Entropy of the canonical names under each level-``k`` suffix."""
    return E.conditional_entropy(_packets(spark, folder), k)


CONDITIONAL_ENTROPY_SQL = f"{_SUFFIX_ENTROPY_SQL} SELECT suffix, entropy FROM ent"


def name_suffix_join(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each eligible name's count joined with its suffix's total."""
    return E.name_suffix_join(_packets(spark, folder), k)


NAME_SUFFIX_JOIN_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT suffix, fqdn, CAST(count(*) AS BIGINT) AS name_count FROM eligible GROUP BY suffix, fqdn)
SELECT suffix, fqdn, name_count, CAST(sum(name_count) OVER (PARTITION BY suffix) AS BIGINT) AS suffix_count
FROM counts"""


def name_contributions(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each canonical name's share of its suffix's entropy."""
    return E.name_contributions(_packets(spark, folder), k)


NAME_CONTRIBUTIONS_SQL = f"""WITH j AS ({NAME_SUFFIX_JOIN_SQL})
SELECT *, CASE WHEN name_count = suffix_count THEN 0.0
               ELSE -(name_count / suffix_count) * log2(name_count / suffix_count) END AS contribution
FROM j"""


def top_suffixes(spark: SparkSession, folder: str, k: int = K, n: int = TOP) -> DataFrame:
    """The ``n`` suffixes of highest name entropy, ties by suffix."""
    return top_n(E.conditional_entropy(_packets(spark, folder), k), n).select("rank", "suffix", "entropy")


def _top_sql(source: str, n: int, key: str = "suffix", score: str = "entropy", by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    cols = f"{by}, " if by else ""
    return f"""SELECT {cols}CAST(rank AS INTEGER) AS rank, {key}, {score} FROM (
  SELECT *, row_number() OVER ({part}ORDER BY round({score}, 9) DESC, {key}) AS rank FROM {source})
WHERE rank <= {n}"""


TOP_SUFFIXES_SQL = f"{_SUFFIX_ENTROPY_SQL} {_top_sql('ent', TOP)}"


def source_name_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """One joint entropy over (source, name) pairs of all packets."""
    return E.source_name_entropy(_packets(spark, folder))


SOURCE_NAME_ENTROPY_SQL = f"""WITH counts AS (SELECT src, dns_qname, count(*) AS n FROM dns_packets GROUP BY ALL)
SELECT coalesce(packets, 0) AS total_packets, coalesce(entropy, 0.0) AS entropy
FROM ({_entropy_sql("counts", "")})"""


def source_name_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Name, source and joint entropies and their mutual information."""
    return E.source_name_mutual_information(_packets(spark, folder))


SOURCE_NAME_MUTUAL_INFORMATION_SQL = f"""WITH named AS (SELECT src, dns_qname FROM dns_packets WHERE dns_qname IS NOT NULL),
cn AS (SELECT dns_qname, count(*) AS n FROM named GROUP BY ALL),
cs AS (SELECT src, count(*) AS n FROM named GROUP BY ALL),
cj AS (SELECT src, dns_qname, count(*) AS n FROM named GROUP BY ALL),
hn AS ({_entropy_sql("cn", "")}), hs AS ({_entropy_sql("cs", "")}), hj AS ({_entropy_sql("cj", "")})
SELECT coalesce(hn.entropy, 0.0) AS h_name, coalesce(hs.entropy, 0.0) AS h_src, coalesce(hj.entropy, 0.0) AS h_joint,
       coalesce(hn.entropy, 0.0) + coalesce(hs.entropy, 0.0) - coalesce(hj.entropy, 0.0) AS mutual_information
FROM hn, hs, hj"""


def source_conditional_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Per source address: packets, distinct names and name entropy."""
    return E.source_conditional_entropy(_packets(spark, folder))


_SOURCE_ENTROPY_SQL = f"""WITH counts AS (SELECT src, dns_qname, count(*) AS n FROM dns_packets
                WHERE src IS NOT NULL AND dns_qname IS NOT NULL GROUP BY ALL),
ent AS ({_entropy_sql("counts", "src")})"""

SOURCE_CONDITIONAL_ENTROPY_SQL = f"{_SOURCE_ENTROPY_SQL} SELECT src, packets, names, entropy FROM ent"


def top_sources_by_entropy(spark: SparkSession, folder: str, n: int = TOP) -> DataFrame:
    """The ``n`` source addresses whose names are most varied."""
    ent = E.source_conditional_entropy(_packets(spark, folder))
    return top_n(ent, n, key="src").select("rank", "src", "packets", "entropy")


TOP_SOURCES_BY_ENTROPY_SQL = f"""{_SOURCE_ENTROPY_SQL}
SELECT CAST(rank AS INTEGER) AS rank, src, packets, entropy FROM (
  SELECT *, row_number() OVER (ORDER BY round(entropy, 9) DESC, src) AS rank FROM ent)
WHERE rank <= {TOP}"""


def name_entropy_by_source_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Per source network: packets, distinct sources and names, name entropy."""
    return E.source_prefix_entropy(_packets(spark, folder))


NAME_ENTROPY_BY_SOURCE_PREFIX_SQL = f"""WITH named AS (
  SELECT src, dns_qname, split_part(src, '::', 1) AS l, split_part(src, '::', 2) AS r
  FROM dns_packets WHERE src IS NOT NULL AND dns_qname IS NOT NULL),
parts AS (
  SELECT *, CASE WHEN l = '' THEN []::VARCHAR[] ELSE string_split(l, ':') END AS lg,
            CASE WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ':') END AS rg FROM named),
prefixed AS (
  SELECT src, dns_qname,
         CASE WHEN position(':' IN src) = 0
              THEN split_part(src, '.', 1) || '.' || split_part(src, '.', 2) || '.' || split_part(src, '.', 3) || '.0/24'
              ELSE array_to_string((CASE WHEN position('::' IN src) > 0
                     THEN list_concat(list_concat(lg, list_transform(range(greatest(8 - len(lg) - len(rg), 0)), lambda x: '0')), rg)
                     ELSE string_split(src, ':') END)[1:3], ':') || '::/48' END AS src_prefix
  FROM parts),
counts AS (SELECT src_prefix, dns_qname, count(*) AS n FROM prefixed GROUP BY ALL),
ent AS ({_entropy_sql("counts", "src_prefix")}),
srcs AS (SELECT src_prefix, CAST(count(DISTINCT src) AS BIGINT) AS sources FROM prefixed GROUP BY ALL)
SELECT ent.src_prefix, packets, sources, names, entropy FROM ent JOIN srcs USING (src_prefix)"""


# --- Per sensor, site and hour -------------------------------------------------

def fqdn_entropy_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Global name entropy and named-packet total per sensor."""
    return E.fqdn_entropy(_packets(spark, folder), by=["sensor_id"])


FQDN_ENTROPY_BY_SENSOR_SQL = f"""WITH counts AS (SELECT sensor_id, dns_qname, count(*) AS n FROM dns_packets
                WHERE dns_qname IS NOT NULL GROUP BY ALL)
SELECT sensor_id, packets AS total_packets, entropy FROM ({_entropy_sql("counts", "sensor_id")})"""


def suffix_entropy_by_sensor(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy computed separately for each sensor."""
    return E.conditional_entropy(_packets(spark, folder), k, by=["sensor_id"])


_SENSOR_SUFFIX_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT sensor_id, suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL),
ent AS ({_entropy_sql("counts", "sensor_id, suffix")})"""

SUFFIX_ENTROPY_BY_SENSOR_SQL = f"{_SENSOR_SUFFIX_SQL} SELECT sensor_id, suffix, entropy FROM ent"


def top_suffixes_by_sensor(spark: SparkSession, folder: str, k: int = K, n: int = TOP) -> DataFrame:
    """Each sensor's ``n`` suffixes of highest entropy."""
    ent = E.conditional_entropy(_packets(spark, folder), k, by=["sensor_id"])
    return top_n(ent, n, by=["sensor_id"]).select("sensor_id", "rank", "suffix", "entropy")


TOP_SUFFIXES_BY_SENSOR_SQL = f"{_SENSOR_SUFFIX_SQL} {_top_sql('ent', TOP, by='sensor_id')}"


def suffix_entropy_by_site(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy per site of the capturing sensor.

    Names are counted per sensor first; only those counts meet the sensor
    list in an inner join (packets of unknown sensors drop out), and are then
    summed per site.  Spark broadcasts the sensor list when its measured size
    is small and shuffles both sides otherwise.
    """
    counts = C.name_suffix_counts(_packets(spark, folder), k, by=["sensor_id"])
    sensors = read_table(spark, folder, "sensors").select("sensor_id", "site")
    per_site = (
        counts.join(sensors, "sensor_id", "inner")
        .groupBy("site", "suffix", "fqdn")
        .agg(F.sum("name_count").alias("name_count"))
    )
    return E.suffix_entropy_of_counts(per_site, ["site"])


SUFFIX_ENTROPY_BY_SITE_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT s.site, e.suffix, e.fqdn, count(*) AS n FROM eligible e JOIN sensors s USING (sensor_id) GROUP BY ALL),
ent AS ({_entropy_sql("counts", "site, suffix")})
SELECT site, suffix, entropy FROM ent"""


_HOUR_SQL = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"


def hourly_fqdn_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Global name entropy and named-packet total per UTC hour of ``ts``."""
    return T.windowed_fqdn_entropy(_packets(spark, folder))


HOURLY_FQDN_ENTROPY_SQL = f"""WITH counts AS (SELECT {_HOUR_SQL} AS window_start, dns_qname, count(*) AS n
                FROM dns_packets WHERE dns_qname IS NOT NULL GROUP BY ALL)
SELECT window_start, packets AS total_packets, entropy FROM ({_entropy_sql("counts", "window_start")})"""


def hourly_suffix_entropy(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy and eligible packets per UTC hour of ``ts``."""
    return T.windowed_suffix_entropy(_packets(spark, folder), k)


_HOURLY_SUFFIX_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT {_HOUR_SQL} AS window_start, suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL),
ent AS ({_entropy_sql("counts", "window_start, suffix")})"""

HOURLY_SUFFIX_ENTROPY_SQL = f"{_HOURLY_SUFFIX_SQL} SELECT window_start, suffix, packets, entropy FROM ent"


def suffix_entropy_change(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Hourly suffix entropy with its change against the hour before."""
    return T.entropy_change(T.windowed_suffix_entropy(_packets(spark, folder), k))


SUFFIX_ENTROPY_CHANGE_SQL = f"""{_HOURLY_SUFFIX_SQL}
SELECT a.window_start, a.suffix, a.entropy, b.entropy AS previous, a.entropy - b.entropy AS delta
FROM ent a LEFT JOIN ent b ON a.suffix = b.suffix AND b.window_start = a.window_start - INTERVAL 1 HOUR"""


def suffix_entropy_by_qtype(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy and eligible packets per DNS query type."""
    return E.conditional_entropy(_packets(spark, folder), k, by=["dns_qtype"], with_packets=True)


SUFFIX_ENTROPY_BY_QTYPE_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT dns_qtype, suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL),
ent AS ({_entropy_sql("counts", "dns_qtype, suffix")})
SELECT dns_qtype, suffix, packets, entropy FROM ent"""


def long_label_suffixes(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Per suffix: packets, distinct names, mean first-label and longest label length."""
    return C.label_length_profile(_packets(spark, folder), k)


LONG_LABEL_SUFFIXES_SQL = f"""WITH {_ELIGIBLE_SQL},
names AS (SELECT suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL)
SELECT suffix, CAST(sum(n) AS BIGINT) AS packets, CAST(count(*) AS BIGINT) AS names,
       avg(length(split_part(fqdn, '.', 1))) AS mean_first_label,
       CAST(max(list_max(list_transform(string_split(fqdn, '.'), lambda x: length(x)))) AS INTEGER) AS max_label
FROM names GROUP BY suffix"""


# --- Levels --------------------------------------------------------------------

def conditional_entropy_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix entropy at every level from 0 to the deepest name."""
    return E.conditional_entropy_all_levels(_packets(spark, folder)).select("k", "suffix", "entropy")


_LEVELS_SQL = f"""WITH named AS (
  SELECT rtrim(dns_qname, '.') AS fqdn, ({_DEPTH_SQL}) AS depth FROM dns_packets WHERE dns_qname IS NOT NULL),
expanded AS (
  SELECT CAST(k AS INTEGER) AS k, fqdn,
         CASE WHEN k = 0 THEN '' ELSE array_to_string(string_split(fqdn, '.')[-k:], '.') END AS suffix
  FROM named, range(0, depth) t(k)),
counts AS (SELECT k, suffix, fqdn, count(*) AS n FROM expanded GROUP BY ALL),
ent AS ({_entropy_sql("counts", "k, suffix")})"""

CONDITIONAL_ENTROPY_ALL_LEVELS_SQL = f"{_LEVELS_SQL} SELECT k, suffix, entropy FROM ent"


def entropy_levels_until_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per level ``k >= 1``: suffixes, eligible packets and the top suffix."""
    return L.entropy_levels(_packets(spark, folder))


ENTROPY_LEVELS_UNTIL_EMPTY_SQL = f"""{_LEVELS_SQL}
SELECT k, CAST(count(*) AS BIGINT) AS suffixes, CAST(sum(packets) AS BIGINT) AS eligible_packets,
       max(entropy) AS max_entropy, arg_min(suffix, (-round(entropy, 9), suffix)) AS top_suffix
FROM ent WHERE k >= 1 GROUP BY k"""


def high_entropy_drilldown(spark: SparkSession, folder: str, threshold: float = DRILLDOWN_THRESHOLD) -> DataFrame:
    """Suffixes whose entropy, and every ancestor's, is above ``threshold``."""
    return L.high_entropy_drilldown(_packets(spark, folder), threshold)


HIGH_ENTROPY_DRILLDOWN_SQL = f"""{_LEVELS_SQL},
hot AS (SELECT k, suffix, entropy FROM ent WHERE k >= 1 AND round(entropy, 9) > {DRILLDOWN_THRESHOLD}),
anc AS (SELECT h.k, h.suffix, j, array_to_string(string_split(h.suffix, '.')[-j:], '.') AS ancestor
        FROM hot h, range(1, h.k) t(j)),
ok AS (SELECT a.k, a.suffix, count(*) AS m FROM anc a JOIN hot h2 ON h2.k = a.j AND h2.suffix = a.ancestor
       GROUP BY ALL)
SELECT h.k, h.suffix,
       CASE WHEN h.k = 1 THEN NULL ELSE array_to_string(string_split(h.suffix, '.')[-(h.k - 1):], '.') END AS parent,
       h.entropy
FROM hot h LEFT JOIN ok USING (k, suffix)
WHERE h.k = 1 OR coalesce(ok.m, 0) = h.k - 1"""


# --- Other inputs ----------------------------------------------------------------

def library_conditional_entropy(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy from names already split into label arrays."""
    return E.label_list_entropy(read_table(spark, folder, "label_lists"), k)


LIBRARY_CONDITIONAL_ENTROPY_SQL = f"""WITH usable AS (
  SELECT array_to_string(labels, '.') AS fqdn, array_to_string(labels[-{K}:], '.') AS suffix
  FROM label_lists
  WHERE labels IS NOT NULL AND len(labels) > {K} AND len(list_filter(labels, lambda x: x IS NULL)) = 0),
counts AS (SELECT suffix, fqdn, count(*) AS n FROM usable GROUP BY ALL)
SELECT suffix, entropy FROM ({_entropy_sql("counts", "suffix")})"""


def url_host_suffix_entropy(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Suffix entropy of the host names of web page addresses."""
    pages = read_table(spark, folder, "pages")
    hosts = pages.select(N.url_host("url").alias("host")).where(F.col("host").isNotNull())
    return E.conditional_entropy(hosts, k, name_col="host")


URL_HOST_SUFFIX_ENTROPY_SQL = f"""WITH hosts AS (
  SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS dns_qname FROM pages),
named AS (SELECT * FROM hosts WHERE dns_qname <> ''),
eligible AS (
  SELECT rtrim(dns_qname, '.') AS fqdn,
         array_to_string(string_split(rtrim(dns_qname, '.'), '.')[-{K}:], '.') AS suffix
  FROM named WHERE ({_DEPTH_SQL}) > {K}),
counts AS (SELECT suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL)
SELECT suffix, entropy FROM ({_entropy_sql("counts", "suffix")})"""


# --- Deduplication ---------------------------------------------------------------

PACKET_COLUMNS = [
    "packet_id", "sensor_id", "ts", "received_at", "ip_version", "protocol", "src", "dst", "src_port",
    "dst_port", "len", "dns_queryid", "dns_qr", "dns_rcode", "dns_qtype", "dns_qname", "dns_answer",
]


def packet_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the packet table without redelivered copies and read it back."""
    out = out or new_work_dir(spark, "packet-dedup")
    packet_dedup_table(_packets(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def packet_dedup_table(packets: DataFrame) -> DataFrame:
    """One row per distinct packet id with the packet columns."""
    return D.packet_dedup(packets.select(*PACKET_COLUMNS))


PACKET_DEDUP_SQL = f"SELECT DISTINCT ON (packet_id) {', '.join(PACKET_COLUMNS)} FROM dns_packets"


def deduplicated_top_suffixes(spark: SparkSession, folder: str, k: int = K, n: int = TOP) -> DataFrame:
    """The top-suffix ranking over one row per distinct packet id."""
    unique = D.packet_dedup(_packets(spark, folder).select("packet_id", "dns_qname"))
    return top_n(E.conditional_entropy(unique, k), n).select("rank", "suffix", "entropy")


DEDUPLICATED_TOP_SUFFIXES_SQL = TOP_SUFFIXES_SQL.replace(
    "FROM dns_packets", "FROM (SELECT DISTINCT ON (packet_id) * FROM dns_packets)"
)


# --- Reports -----------------------------------------------------------------------

def entropy_report_from_packets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The entropy report over the decoded packet table; saves the ranking."""
    out = out or new_work_dir(spark, "ranking")
    return R.entropy_report(_packets(spark, folder), K, TOP, out=out)


ENTROPY_REPORT_FROM_PACKETS_SQL = f"""{_SUFFIX_ENTROPY_SQL},
top AS ({_top_sql('ent', TOP)}),
fq AS ({FQDN_ENTROPY_SQL})
SELECT top.suffix, top.entropy, fq.entropy AS fqdn_entropy, fq.total_packets
FROM fq LEFT JOIN top ON TRUE"""


def ranking_text_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the top-suffix ranking as one text file and read its lines back."""
    out = out or new_work_dir(spark, "ranking")
    top = top_n(E.conditional_entropy(_packets(spark, folder), K), TOP)
    sinks.write_ranking(top, out)
    return sinks.read_ranking_lines(spark, out)


def daily_entropy_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The entropy report per UTC day; saves one ranking folder per day."""
    out = out or new_work_dir(spark, "daily-ranking")
    return R.daily_entropy_report(_packets(spark, folder), K, TOP, out=out)


_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER))"

DAILY_ENTROPY_REPORT_SQL = f"""WITH {_ELIGIBLE_SQL},
counts AS (SELECT {_DAY_SQL} AS day, suffix, fqdn, count(*) AS n FROM eligible GROUP BY ALL),
ent AS ({_entropy_sql("counts", "day, suffix")}),
top AS ({_top_sql('ent', TOP, by='day')}),
raw AS (SELECT {_DAY_SQL} AS day, dns_qname, count(*) AS n FROM dns_packets WHERE dns_qname IS NOT NULL GROUP BY ALL),
fq AS ({_entropy_sql("raw", "day")})
SELECT fq.day, top.suffix, top.entropy, fq.entropy AS fqdn_entropy, fq.packets AS total_packets
FROM fq LEFT JOIN top ON top.day = fq.day"""
