"""A small encoder of libpcap captures for tests, built from the format
specifications, so that the decoder is checked against independent bytes."""

from __future__ import annotations

import socket
import struct


def dns_message(name: str | None, qid: int = 0x1234, response: bool = False, raw_question: bytes | None = None) -> bytes:
    flags = 0x8180 if response else 0x0100
    if raw_question is not None:
        return struct.pack(">HHHHHH", qid, flags, 1, 0, 0, 0) + raw_question
    if name is None:
        return struct.pack(">HHHHHH", qid, flags, 0, 0, 0, 0)
    labels = [x for x in name.rstrip(".").split(".") if x] if name != "." else []
    qname = b"".join(bytes([len(x)]) + x.encode() for x in labels) + b"\x00"
    return struct.pack(">HHHHHH", qid, flags, 1, 0, 0, 0) + qname + b"\x00\x01\x00\x01"


def udp(sport: int, dport: int, payload: bytes) -> bytes:
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), 0) + payload


def tcp(sport: int, dport: int, message: bytes) -> bytes:
    header = struct.pack(">HHIIBBHHH", sport, dport, 1, 0, 5 << 4, 0x18, 65535, 0, 0)
    return header + struct.pack(">H", len(message)) + message


def ipv4(src: str, dst: str, proto: int, payload: bytes, frag_offset: int = 0, more: bool = False) -> bytes:
    flags = (0x2000 if more else 0) | frag_offset
    header = struct.pack(
        ">BBHHHBBH4s4s", 0x45, 0, 20 + len(payload), 1, flags, 64, proto, 0,
        socket.inet_aton(src), socket.inet_aton(dst),
    )
    return header + payload


def ipv6(src: str, dst: str, next_header: int, payload: bytes) -> bytes:
    return (
        struct.pack(">IHBB", 6 << 28, len(payload), next_header, 64)
        + socket.inet_pton(socket.AF_INET6, src)
        + socket.inet_pton(socket.AF_INET6, dst)
        + payload
    )


def ethernet(packet: bytes, ethertype: int = 0x0800, vlan: int | None = None) -> bytes:
    head = b"\x02\x00\x00\x00\x00\x02" + b"\x02\x00\x00\x00\x00\x01"
    if vlan is not None:
        head += struct.pack(">HH", 0x8100, vlan)
    return head + struct.pack(">H", ethertype) + packet


def linux_cooked(packet: bytes, ethertype: int = 0x0800) -> bytes:
    return struct.pack(">HHH8sH", 0, 1, 6, b"\x02\x00\x00\x00\x00\x01\x00\x00", ethertype) + packet


def loopback(packet: bytes, family: int = 2, order: str = "<") -> bytes:
    return struct.pack(order + "I", family) + packet


def capture(records, link_type: int = 1, order: str = "<", nanos: bool = False, snaplen: int = 65535) -> bytes:
    """``records`` is a list of ``(seconds, fraction, frame)`` or
    ``(seconds, fraction, frame, orig_len)``."""
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, snaplen, link_type)
    for rec in records:
        sec, frac, frame = rec[:3]
        orig = rec[3] if len(rec) > 3 else len(frame)
        out += struct.pack(order + "IIII", sec, frac, len(frame), orig) + frame
    return out
