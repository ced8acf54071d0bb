"""Finding benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, units and names turn into typed
placeholders, other words are lower-cased.  Five-token windows of the
templates are looked up in a hash table of the benchmark's windows.  A
document that holds at least 0.8 of an item's windows holds the item, if most
of the item's values are unchanged or change alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.tables import by_sorting, saved

NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"  # private characters, which texts do not use
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|min|h|hours?|minutes?|days?|weeks?|years?|miles?|feet|inches|pounds?|dollars?|euros?|kmh|mph|%|€"
MEASURE = re.compile(rf"(\d[\d.,]*+)[  ]?({UNITS})(?!\w)")
DIGITS = re.compile(r"\d+(?:[.,]\d+)*+")
# Words that open sentences without being names; any other capitalised word counts as one, wherever it stands.
OPENERS = (
    "The|An|This|That|These|Those|There|Then|He|She|It|They|We|You|His|Her|Their|Its|My|Your|Our|If|When|While|After|Before|"
    "How|What|Which|Who|Where|Why|Each|Every|All|Some|In|On|At|For|From|To|Of|And|Or|But|So|As|By|With|Find|Is|Are|Do|Does|"
    "Der|Die|Das|Ein|Eine|Er|Sie|Es|Wie|Was|Wer|Wenn|El|La|Los|Las|Un|Una|Si|Le|Les|Une|Il|Elle"
)
LETTERS = [chr(i) for i in range(0x530)]  # Latin, Greek and Cyrillic
CAPITALS, SMALL = ("".join(filter(kind, LETTERS)) for kind in (str.isupper, str.islower))
# The first check passes over everything but capitals, which makes the search three times as fast.
CAPITAL = re.compile(rf"(?=[{CAPITALS}])(?!(?:{OPENERS})\b)\b([{CAPITALS}][{SMALL}]+)\b")
TOKEN = re.compile(rf"[^\W_]+|[{NUMBER}{UNIT}{NAME}]")
POINTING_BACK = {("of", "them"), ("of", "these"), ("of", "those"), ("de", "ellos"), ("de", "ellas"), ("d", "entre"), ("von", "ihnen")}
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BENCHMARK_CHARS = 16_000_000  # characters of benchmark text looked up in one pass over the documents


def template(text: str) -> list[str]:
    """The tokens of ``text`` with numbers, units and names as placeholders."""
    text = MEASURE.sub(f" {NUMBER} {UNIT} ", text)
    text = DIGITS.sub(f" {NUMBER} ", text)
    return TOKEN.findall(CAPITAL.sub(f" {NAME} ", text).lower())


def slots(text: str) -> list[str | None]:
    """For each token of the template the value behind its placeholder, or None for a word."""
    values: dict[str, list[str]] = {NUMBER: [], UNIT: [], NAME: []}

    def both(m: re.Match) -> str:
        values[UNIT].append(m[2].lower())
        return f" {m[1]} {UNIT} "

    def keep(kind: str):
        return lambda m: values[kind].append(m[m.re.groups].lower()) or f" {kind} "

    text = CAPITAL.sub(keep(NAME), DIGITS.sub(keep(NUMBER), MEASURE.sub(both, text)))
    queues = {kind: iter(found) for kind, found in values.items()}
    return [next(queues[token]) if token in queues else None for token in TOKEN.findall(text.lower())]


class TokenHashes(dict):
    """64-bit hashes of tokens; holds a bounded number of them."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[token] = xxhash.xxh3_64_intdigest(token)
        return value


def window_hashes(tokens: list[str], hashes: TokenHashes, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive tokens."""
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    n = max(0, len(tokens) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * FACTOR + h[j : j + n]
    return total


def consistent(
    places: dict[int, list[int]], item: list[str | None], words: list[str], doc: list[str | None], width: int
) -> bool:
    """Whether the document's values suit the item: most are unchanged, or most change alike.

    ``places`` has the document positions of each item window.  Each window is
    read at the shift between item and document that most windows share.
    ``words`` is the item's template.  A value changes alike if it stands for one
    value wherever it has the same role, told by the unit or word after it: in
    "2 apples for 2 dollars" the two numbers are free of each other.  A number that
    points back ("3 of them") must repeat a value that its number stands for.
    """
    shifts = Counter(at - i for i, found in places.items() for at in found)
    pairs: dict[int, str | None] = {}
    for i, found in places.items():
        shift = max((at - i for at in found), key=lambda s: (shifts[s], -s))
        pairs |= {k: doc[k + shift] for k in range(i, i + width) if item[k] is not None}
    if 2 * sum(item[k] == value for k, value in pairs.items()) > len(pairs):
        return True
    roles: dict[tuple, Counter] = defaultdict(Counter)
    meaning: dict[str | None, set[str | None]] = defaultdict(set)
    back = {k for k in pairs if words[k] == NUMBER and tuple(words[k + 1 : k + 3]) in POINTING_BACK}
    for k in pairs.keys() - back:
        following = (item[k + 1] or words[k + 1]) if words[k] == NUMBER and k + 1 < len(words) else ""
        roles[item[k], following][pairs[k]] += 1
        meaning[item[k]].add(pairs[k])
    if any(item[k] in meaning and pairs[k] not in meaning[item[k]] for k in back):
        return False
    alike = sum(max(values.values()) for values in roles.values())
    return 2 * alike > len(pairs) - len(back) or len(pairs) == len(back)


def stands_alone(item: str) -> re.Pattern:
    """Finds ``item`` as a whole sentence or line, in any case and punctuation."""
    words = r"[\W_]+".join(map(re.escape, re.findall(r"[^\W_]+", item)))
    return re.compile(rf"(?:\A|[.!?:\n])[^\w\n]*{words}[^\w\n.!?]*(?:[.!?\n]|\Z)", re.IGNORECASE)


def find_in_documents(docs: DataFrame, items: list[tuple[int | None, str]], width: int, share: float) -> DataFrame:
    """The leaks of a bounded list of benchmark ``items`` into ``docs``."""
    hashes = TokenHashes()
    templates = [template(text) for _, text in items]
    windows = [window_hashes(words, hashes, width) for words in templates]
    short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # by tokens and their hash
    for i, words in enumerate(templates):
        if 0 < len(words) < width:
            short[len(words)][int(window_hashes(words, hashes, len(words))[0])].append(i)
    owner = np.repeat(np.arange(len(items)), [len(w) for w in windows])
    place = np.concatenate([np.arange(len(w)) for w in windows] or [np.zeros(0, int)])
    keys = np.concatenate(windows or [np.zeros(0, np.uint64)])
    order = np.argsort(keys, kind="stable")
    table = docs.sparkSession.sparkContext.broadcast(
        (keys[order], owner[order], place[order], [len(np.unique(w)) for w in windows], items, {n: dict(t) for n, t in short.items()})
    )

    def leaks(text: str, hashes: TokenHashes) -> Iterator[tuple[int | None, float]]:
        keys, owner, place, sizes, items, short = table.value
        words = template(text)
        for n, known in short.items():
            for value in known.keys() & set(window_hashes(words, hashes, n).tolist()):
                yield from ((items[i][0], 1.0) for i in known[value] if stands_alone(items[i][1]).search(text))
        if not len(keys):
            return
        own = window_hashes(words, hashes, width)
        first = np.searchsorted(keys, own)
        hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == own)
        places: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        found: dict[int, set[int]] = defaultdict(set)
        for at in hits.tolist():
            for k in range(first[at], np.searchsorted(keys, own[at], side="right")):
                places[int(owner[k])][int(place[k])].append(at)
                found[int(owner[k])].add(int(own[at]))
        values = None
        for i in found:
            if len(found[i]) >= share * sizes[i]:
                values = values or slots(text)
                if consistent(places[i], slots(items[i][1]), template(items[i][1]), values, width):
                    yield items[i][0], len(found[i]) / sizes[i]

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in source:
            rows = [
                {"doc_id": doc_id.as_py(), "item_id": item_id, "matched_share": matched_share}
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for item_id, matched_share in leaks(text.as_py() or "", hashes)
            ]
            yield pa.RecordBatch.from_pylist(rows, LEAK)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(batches, "doc_id long, item_id long, matched_share double")


LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("matched_share", pa.float64())])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``matched_share`` for each benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text``.  It is looked up in parts of
    bounded size, each in one pass over the documents; a benchmark of up to
    16 million characters takes one.  An item of fewer than ``width`` tokens is
    found where a whole sentence or line consists of it, values unchanged.  Items without a word,
    null ones included, match nothing.  Ids may be null and are returned so; repeated rows of either
    table are found each by itself, equal items once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // BENCHMARK_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    leaks = None
    for i in range(parts):
        chosen = [(r["item_id"], r["text"]) for r in items.where(part == i).distinct().toLocalIterator()]
        found = find_in_documents(docs, chosen, width, share)
        leaks = found if leaks is None else leaks.unionByName(found)
    return leaks


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    A document without ``doc_id`` is known by a hash of its text.
    """
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    found = benchmark_leaks(docs.select(key.alias("doc_id"), "text"), benchmark)
    leaks = saved(found.select(F.col("doc_id").alias("leaking")).distinct(), "benchmark-leaks")
    return docs.join(by_sorting(leaks), key == leaks["leaking"], "left_anti")
