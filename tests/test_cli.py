"""The command-line report over a folder of captures."""

import gzip
import os

import pytest

import pcapgen as G
from dnsstats import cli


def _capture(names):
    frames = [
        (1704067200 + i, 0, G.ethernet(G.ipv4("10.0.0.1", "10.0.0.53", 17, G.udp(40000 + i, 53, G.dns_message(n)))))
        for i, n in enumerate(names)
    ]
    return G.capture(frames)


def test_usage_without_arguments(capsys):
    assert cli.main(["only", "two"]) == 0
    assert "usage" in capsys.readouterr().out


@pytest.mark.parametrize("level", ["-1", "two", "1.5"])
def test_bad_level_rejected_before_reading(level, capsys):
    assert cli.main(["/no/such/folder", level, "/no/such/out"]) == 2
    assert "non-negative integer" in capsys.readouterr().err


def test_report_over_a_folder(spark, scratch, capsys):
    folder = os.path.join(scratch, "caps")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.pcap"), "wb") as f:
        f.write(_capture(["x1.tunnel.net", "x2.tunnel.net", "www.example.com", "mail.example.com", "www.example.com"]))
    with open(os.path.join(folder, "b.pcap.gz"), "wb") as f:
        f.write(gzip.compress(_capture(["x3.tunnel.net", "x4.tunnel.net"])))
    # A made-up unreadable file: not a capture at all.
    with open(os.path.join(folder, "c.pcap"), "wb") as f:
        f.write(b"this is not a capture file")
    out = os.path.join(scratch, "out")
    assert cli.main([folder, "2", out], spark=spark) == 0
    captured = capsys.readouterr()
    assert "(tunnel.net,2.0)" in captured.out
    assert "Packets with a name: 7" in captured.out
    assert "c.pcap" in captured.err and "bad_format" in captured.err
    part = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(part) == 1
    lines = open(os.path.join(out, part[0])).read().splitlines()
    assert lines[0] == "(tunnel.net,2.0)" and lines[1].startswith("(example.com,0.918")
    with pytest.raises(Exception):
        cli.main([folder, "2", out], spark=spark)
