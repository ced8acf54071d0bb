"""Known values on second inputs: a DNS log derived from the events table
and host names of the pages table."""

import os

import pytest

from dnsstats.jobs import packets as P
from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E
from dnsstats.operators.ranking import top_n

# A synthetic DNS log derived from the events table (made up for tests): nulls,
# the root name, shallow names, mixed case, missing trailing dots, a one-name
# suffix and a high-entropy suffix.
DNS_LOG_SQL = """
SELECT event_id AS packet_no,
       '10.0.' || CAST(user_id % 7 AS STRING) || '.' || CAST(user_id % 251 AS STRING) AS src,
       CASE
         WHEN event_id % 20 = 0 THEN NULL
         WHEN event_id % 97 = 1 THEN '.'
         WHEN event_id % 89 = 2 THEN zone_name || '.'
         WHEN event_id % 83 = 3 THEN 'only.quiet.org.'
         WHEN event_type = 'error'
           THEN substr(md5(CAST(event_id AS STRING)), 1, 12) || '.t.tunnel.net.'
         WHEN event_id % 13 = 4 THEN upper(event_type) || '.' || zone_name || '.'
         WHEN event_id % 11 = 5 THEN event_type || '.' || zone_name
         WHEN event_id % 3 = 0 THEN event_type || '.' || zone_name || '.'
         ELSE event_type || '.h' || CAST(event_id % (1 + user_id % 9) AS STRING)
              || '.' || zone_name || '.'
       END AS dns_qname
FROM (SELECT *, 'z' || CAST(user_id % 24 AS STRING) || '.' ||
             CASE user_id % 3 WHEN 0 THEN 'com' WHEN 1 THEN 'net' ELSE 'org' END AS zone_name
      FROM events) e
"""

# scale: (total, names, entropy, joint entropy, suffix counts at k=1,2,3, top two at k=2)
EXPECTED = {
    "sf0.001": (950, 499, 8.601473, 8.707624, (3, 17, 58), [("tunnel.net", 7.546894), ("z6.com", 4.496815)]),
    "sf0.01": (9500, 2796, 10.373764, 12.070067, (3, 26, 169), [("tunnel.net", 10.854089), ("z7.net", 4.735625)]),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_dns_log_goldens(spark, data_root, scale):
    spark.read.parquet(os.path.join(data_root, scale, "events.parquet")).createOrReplaceTempView("events")
    log = spark.sql(DNS_LOG_SQL)
    total, names, h, joint, suffixes, top2 = EXPECTED[scale]
    row = E.fqdn_entropy(log).collect()[0]
    assert row.total_packets == total
    assert row.entropy == pytest.approx(h, abs=1e-6)
    assert C.name_counts(log).count() == names
    assert E.source_name_entropy(log).collect()[0].entropy == pytest.approx(joint, abs=1e-6)
    assert tuple(E.conditional_entropy(log, k).count() for k in (1, 2, 3)) == suffixes
    got = [(r.suffix, round(r.entropy, 6)) for r in top_n(E.conditional_entropy(log, 2), 2).collect()]
    assert got == top2


def test_page_hosts(spark, data_root):
    got = {r.suffix: r.entropy for r in P.url_host_suffix_entropy(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == pytest.approx({"example.com": 4.414954, "example.net": 3.654890, "example.org": 3.454060}, abs=1e-6)
