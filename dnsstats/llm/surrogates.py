"""Replacing personal data by surrogates that read like the original.

Detected values (people's names, e-mail and IPv4 addresses, phone and card
numbers, secrets) get made-up values of the same type and format.  A
surrogate follows from the value and a secret key alone, so one person keeps
one surrogate in all documents, and a corpus-wide check makes sure that two
values never share one.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import ipaddress
import re
import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dnsstats.llm.people import GIVEN, GIVEN_NAMES, people
from dnsstats.llm.tables import by_sorting, matched, saved

# What made-up surnames are put together from, and of how many pieces.
SYLLABLES = {
    "latin": (4, "bar ber dal den fel gar hol kan lam mar nor pel ran ros sal ten tor val wen zim"),
    "cyrillic": (4, "бар бел вол гор дан кар лан мар нов пел ром сар тал тур чер"),
    "greek": (4, "βαρ γαλ δεν καρ λαμ μαν νικ παλ ραν σαρ ταλ φιλ"),
    "arabic": (4, "با دا را سا فا كا لا ما نا وا بي دي ري سي"),
    "hebrew": (4, "בר גל דן הר זמ טל כר לב מר נו פל רון"),
    "devanagari": (4, "का गा दे ना पा बा मा रा ला वा सा हा"),
    "han": (3, "安 柏 春 德 恩 凡 光 恒 嘉 康 乐 茂 宁 鹏 清 仁 山 泰 维 祥 逸 远 泽 忠"),
    "hangul": (3, "강 건 경 규 나 도 라 미 배 선 수 연 영 우 윤 재 주 진 태 하"),
}
SCRIPTS = {
    "cyrillic": "\u0400-\u052f", "greek": "\u0370-\u03ff\u1f00-\u1fff", "arabic": "\u0600-\u06ff", "hebrew": "\u0590-\u05ff",
    "devanagari": "\u0900-\u097f", "han": "\u3040-\u30ff\u4e00-\u9fff", "hangul": "\uac00-\ud7a3",
}
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}")
NUMERIC = re.compile(
    r"(?<![\w.])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{1,7})(?!\w)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\))(?:[ .-]?\d{2,4}){2,4}|(?<!-)\d{3}([.-])\d{3}\5\d{4})(?![\w-]))"
)
# Any other number with separators may be a list of years or pages, so only words before it make it a phone number.
CALLED = re.compile(
    r"\b(?i:tel|telephone|phone|call|dial|fax|mobile|cell|telefon|handy|téléphone|teléfono|móvil)\b[.:]?"
    r"(?:\s+(?i:me|us|at|on|no|number|is)\b[.:]?){0,3}\s*(\+?\(?\d(?:[ ().-]{0,2}\d){6,14})(?!\w)"
)
IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
SECRET = re.compile(
    r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))[\"']?\s*[=:]\s*[\"']?([^\s\"']{8,})"
)


def is_ipv6(value: str) -> bool:
    """Whether ``value`` is an address in use, rather than a time, a ratio or a row of colons."""
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def identity(kind: str, value: str) -> str:
    """What a value is known by: e-mail addresses are alike in any case."""
    return value.lower() if kind == "email" else value


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and type of each value to replace, in order, without overlaps."""
    found = [(m.start(1), m.end(1), "secret") for m in SECRET.finditer(text)]
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    found += [(*m.span(), m.lastgroup or "") for m in NUMERIC.finditer(text)]
    found += [(*m.span(1), "phone") for m in CALLED.finditer(text)]
    found += [(*m.span(), "ip6") for m in IPV6.finditer(text) if is_ipv6(m[0])]
    found += people(text)
    kept, end = [], 0
    for entity in sorted(set(found), key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def stream(key: bytes, *parts: object) -> Iterator[int]:
    """An endless series of 16-bit numbers that follows from the key and the parts."""
    message, block = "\0".join(map(str, parts)).encode(), 0
    while True:
        digest = hmac.new(key, message + b"\0" + str(block).encode(), hashlib.sha256).digest()
        yield from (digest[i] << 8 | digest[i + 1] for i in range(0, 32, 2))
        block += 1


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (1 + (i % 2 == 0)) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def same_shape(value: str, numbers: Iterator[int]) -> str:
    """``value`` with other digits for digits and letters for letters; the rest stays."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    made = []
    for c in value:
        if c.isdigit():
            made.append(str(next(numbers) % 10))
        elif c.isalpha():
            letter = letters[next(numbers) % len(letters)]
            made.append(letter.upper() if c.isupper() else letter)
        else:
            made.append(c)
    return "".join(made)


@functools.cache
def keyed_order(group: str, key: bytes) -> list[str]:
    """The given names of one script and gender in an order that follows from the key."""
    return sorted(GIVEN_NAMES[group], key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The made-up value that replaces ``value``; another one for each ``attempt``."""
    numbers = stream(key, kind, value, attempt)
    if kind == "given":  # a keyed order of the names of this gender and script; each is replaced by the next
        names = keyed_order(GIVEN[value], key)
        return names[(names.index(value) + 1) % len(names)]
    if kind == "surname":
        script = next((name for name, letters in SCRIPTS.items() if re.search(f"[{letters}]", value)), "latin")
        pieces, parts = SYLLABLES[script][0], SYLLABLES[script][1].split()
        return "".join(parts[next(numbers) % len(parts)] for _ in range(pieces + attempt)).capitalize()
    if kind == "email":
        name, domain = value.rsplit("@", 1)
        host = "".join(f"{next(numbers):04x}" for _ in range(3))
        return f"{same_shape(name, numbers)}@{host}.example.{domain.rsplit('.', 1)[1]}"
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "ip6":
        # The first digits tell public, private and local networks apart.
        return value[:3] + "".join(f"{next(numbers) % 15 + 1:x}" if c != ":" else c for c in value[3:])
    if kind == "card":
        made = same_shape(value[1:-1], numbers)
        digits = re.sub(r"\D", "", value)
        valid = luhn_digit(digits[:-1]) == digits[-1]
        last = luhn_digit(re.sub(r"\D", "", value[0] + made)) if valid else str(next(numbers) % 10)
        return value[0] + made + last
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)", value)
        kept = country[0] if country else ""
        return kept + same_shape(value[len(kept) :], numbers)
    return same_shape(value, numbers)


def found_values(docs: DataFrame) -> DataFrame:
    """``text_key`` and the distinct ``values`` (type and value) of each text that holds any."""

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                if spans := entities(text):
                    distinct = sorted({(kind, identity(kind, text[i:j])) for i, j, kind in spans})
                    rows.append({"text_key": key, "values": [{"kind": k, "value": v} for k, v in distinct]})
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    rows = docs.select(text_key(), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, "text_key long, values array<struct<kind: string, value: string>>")


FOUND = pa.schema(
    [("text_key", pa.int64()), ("values", pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]
)


def text_key():
    return F.xxhash64("text").alias("text_key")


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each row of ``values`` (``kind``, ``value``), no two alike.

    A surrogate that two values share, or that is itself a value of the
    corpus, is drawn again for all but one of them until none is left.
    """

    def draw(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = zip(*(batch[c].to_pylist() for c in ("kind", "value", "attempt")), strict=True)
            made = pa.array([surrogate(kind, value, key, attempt) for kind, value, attempt in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "surrogate"])

    shape = "kind string, value string, attempt int, surrogate string"
    ready = saved(values.withColumn("attempt", F.lit(0)).mapInArrow(draw, shape), "surrogates")
    while True:
        changeable = ready.where("kind <> 'given'")
        shared = changeable.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n"))
        shared = shared.where("n > 1").select("kind", "surrogate", "owner")
        real = values.select("kind", F.col("value").alias("surrogate"), F.lit(None).cast("string").alias("owner"))
        real = real.join(changeable.select("kind", "surrogate").distinct(), ["kind", "surrogate"], "left_semi")
        clashes = saved(shared.unionByName(real).groupBy("kind", "surrogate").agg(
            F.when(F.count("owner") == F.count("*"), F.min("owner")).alias("owner")), "surrogate-clashes")
        if clashes.isEmpty():
            return ready.drop("attempt")
        marked = ready.join(clashes.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left")
        again = F.coalesce(F.col("clash"), F.lit(False)) & ~F.col("value").eqNullSafe(F.col("owner")) & (F.col("kind") != "given")
        marked = marked.withColumn("again", again)
        fresh = marked.where("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        ready = saved(marked.where("not again").select(ready.columns).unionByName(fresh.mapInArrow(draw, shape)), "surrogates")


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by surrogates; other columns stay.

    The same value, ``key`` and corpus give the same surrogate in every
    document.  Keep the key secret: with it, a guess of a value can be
    tested.  Without a key a random one is drawn for this call.  Null and empty texts stay as they are, and so does a text without findings.
    """
    secret = (key or secrets.token_hex(32)).encode()
    found = saved(found_values(docs).distinct(), "personal-data")
    each = found.select("text_key", F.explode("values").alias("v")).select("text_key", "v.kind", "v.value")
    replaced = distinct_surrogates(each.select("kind", "value").distinct(), secret)
    maps = matched(each, replaced, ["kind", "value"], "inner").groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("surrogates")
    )
    packed = docs.select(F.struct("*").alias("row"), text_key()).join(by_sorting(saved(maps, "surrogate-maps")), "text_key", "left")
    table = packed.select("row", F.col("row.text").alias("text"), "surrogates")
    text = F.when(F.col("surrogates").isNull(), F.col("text")).otherwise(rewritten("text", "surrogates"))
    return table.select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


@F.pandas_udf(StringType())
def rewritten(texts, surrogates):
    """Each text with its values replaced by their surrogates."""
    made = []
    for text, known in zip(texts, surrogates, strict=True):
        if known is None or text is None:
            made.append(text)
            continue
        by_value = {(s["kind"], s["value"]): s["surrogate"] for s in known}
        parts, end = [], 0
        for i, j, kind in entities(text):
            parts += [text[end:i], by_value[kind, identity(kind, text[i:j])]]
            end = j
        made.append("".join([*parts, text[end:]]))
    return texts.__class__(made, dtype=object)
