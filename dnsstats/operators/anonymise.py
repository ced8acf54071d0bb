"""Packet tables that can be shared: no readable addresses or names, but the same structure."""

from __future__ import annotations

import ipaddress
import secrets
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.operators.dedup import packet_dedup
from dnsstats.sources._shipping import ship_library

REMEMBERED = 200_000  # labels and address beginnings whose replacement a task keeps


class Replacements:
    """Keyed replacements for addresses and names; the same key gives the same ones."""

    def __init__(self, key: str) -> None:
        self.secret = blake2b(key.encode()).digest()
        self.digest = lru_cache(REMEMBERED)(self._digest)

    def __reduce__(self) -> tuple:
        return _with_secret, (self.secret,)

    def _digest(self, kind: bytes, value: bytes) -> bytes:
        return blake2b(value, digest_size=32, key=self.secret, person=kind).digest()

    def address(self, text: bytes) -> str | None:
        """An address of the same version; two that agree in just their first n bits still do.

        Whether a bit turns over depends on the key and the bits before it.  One
        digest for the bytes before holds a bit for each of the 255
        beginnings that the next byte's bits can have.
        """
        try:
            found = ipaddress.ip_address(text.decode("ascii"))
        except ValueError:
            return None
        if getattr(found, "scope_id", None) is not None:
            return None
        data, out = found.packed, bytearray()
        for i, byte in enumerate(data):
            turns = int.from_bytes(self.digest(b"v%d" % found.version, data[:i]))
            flips = 0
            for bit in range(8):
                beginning = (1 << bit) | (byte >> (8 - bit))
                flips = flips << 1 | (turns >> beginning & 1)
            out.append(byte ^ flips)
        return str(ipaddress.ip_address(bytes(out)))

    def name(self, text: bytes) -> str:
        """The name with every label replaced; dots and empty labels stay."""
        return ".".join(self.digest(b"label", label)[:16].hex() if label else "" for label in text.split(b"."))


def _with_secret(secret: bytes) -> Replacements:
    made = Replacements("")
    made.secret = secret
    return made


def replaced(column: str, replace: Callable[[bytes], str | None]) -> Column:
    """``column`` with each value replaced, each different one of a batch once.

    The key travels with the Python function, so that it shows in no query plan or event log.
    """

    @F.arrow_udf("string")
    def change(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        new = pa.array([replace(value) for value in coded.dictionary.to_pylist()], pa.string())
        return new.take(coded.indices)

    return change(F.col(column).cast("binary"))


def anonymised(packets: DataFrame, key: str | None = None) -> DataFrame:
    """``packets``, each once, with ``src``, ``dst`` and ``dns_qname`` replaced under a secret ``key``.

    Networks stay together: addresses that share their first n bits share
    them afterwards.  Equal labels of names stay equal and different ones
    different, so entropies per name, suffix and client are unchanged.  Nulls stay null, and text that is no
    address becomes null.  Without a ``key`` a random one is drawn, and no second run gives the same table.
    """
    if key == "":
        raise ValueError("the key must not be empty")
    ship_library()
    new = Replacements(key or secrets.token_hex(32))
    return packet_dedup(packets).withColumns(
        {"src": replaced("src", new.address), "dst": replaced("dst", new.address), "dns_qname": replaced("dns_qname", new.name)}
    )
