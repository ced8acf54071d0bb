"""Each text operator against a plain, slow version of itself, with odd rows among the input."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from dnsstats.llm import (
    blocks,
    chat,
    decontamination,
    language_model,
    licenses,
    mixing,
    quality,
    simhash,
    suffixes,
    surrogates,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"  # n_words clashes with results


def sentence(seed: int, n: int) -> str:
    """Made-up words that differ from seed to seed."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[: 2 + i % 5] for i in range(n))


@pytest.fixture(scope="module")
def rows():
    shared, near = sentence(1, 40), sentence(2, 300)
    texts = [
        f"{sentence(3, 70)} {shared} {sentence(4, 30)}",
        f"{shared}\n{sentence(5, 60)} {shared}",
        near,
        near + " tail",
        near,
        None,
        "",
        " \t\n\x0b",
        "word",
        "aé" * 400,
        "### " * 80,
        "x y z " * 60,
        "\n".join(["one line again and again"] * 30),
        sentence(6, 20_000),
    ]
    made = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)]
    return made + [(100 + i, sentence(50 + i, 60 + i), "en", "big", "x") for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed(units, width):
    """Which units a window covers that was seen before, document by document."""
    seen, marks = set(), []
    for row in units:
        gone = [False] * len(row)
        for i in range(len(row) - width + 1):
            window = tuple(row[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        marks.append(gone)
    return marks


def test_repeated_passages_go_and_first_ones_stay(docs, rows, empty):
    found = {r["doc_id"]: r for r in blocks.without_repeated_passages(docs).collect()}
    marks = removed([words(r[1]) for r in rows], 20)
    for row, gone in zip(rows, marks, strict=True):
        kept = " ".join(w for w, g in zip(words(row[1]), gone, strict=True) if not g)
        assert (found[row[0]]["kept"], found[row[0]]["n_removed"]) == (kept, sum(gone))
    assert blocks.without_repeated_passages(empty).count() == 0


def test_repeated_bytes_go_and_first_ones_stay(docs, rows, empty):
    short = [r for r in rows if len(r[1] or "") < 10_000]
    found = {r["doc_id"]: r for r in suffixes.without_repeated_text(docs).collect()}
    for row, gone in zip(short, removed([(r[1] or "").encode() for r in short], 100), strict=True):
        kept = bytes(b for b, g in zip((row[1] or "").encode(), gone, strict=True) if not g)
        spans = len(re.findall("1+", "".join("1" if g else "0" for g in gone)))
        assert (bytes(found[row[0]]["kept"]), found[row[0]]["n_spans"]) == (kept, spans)
    assert suffixes.without_repeated_text(empty).count() == 0


def test_suffix_levels_find_every_earlier_suffix(monkeypatch):
    import numpy as np

    monkeypatch.setattr(suffixes, "PART", 32)
    text = np.random.default_rng(3).integers(0, 3, 3005).astype(np.uint8)  # zero bytes included
    family, seen = suffixes.SuffixArrays(text, 6), set()
    for i in range(0, 3000, 70):
        places = np.arange(i, min(i + 70, 3000))
        for place, later in zip(places.tolist(), family.add(places), strict=True):
            own = text[place : place + 6].tobytes()
            assert later == (own in seen)
            seen.add(own)
    assert sum(map(len, family.levels)) == len(seen)
    for level in family.levels:
        own = [text[place : place + 6].tobytes() for place in level]
        assert own == sorted(own)


def test_copies_with_equal_hashes_are_told_apart(monkeypatch):
    import numpy as np

    monkeypatch.setattr(suffixes, "POWERS", np.zeros_like(suffixes.POWERS))  # all texts of a size hash alike
    text = np.frombuffer(b"abcdabcdabce", np.uint8)
    later = suffixes.later_copies(np.array([1, 2, 3]), np.zeros(3, int), np.ones(3, int), text, 4)
    assert later.tolist() == [False, True, False]


def test_simhash_components_match_all_pairs(docs, rows, empty):
    prints = {}
    for doc_id, text, *_ in rows:
        own = [w.encode().lower() for w in words(text)]
        shingles = [b" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], component[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(component.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_statistics(docs, rows, empty):
    found = {r["doc_id"]: r for r in quality.document_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        own, text = words(text), text or ""
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        times, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            repeated |= {i, i + 1, i + 2} if times[window] > 1 else set()
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = found[doc_id]
        assert tuple(row[c] for c in quality.STATISTICS) == expected
        assert row["base_failed"] == (len(own) < 50 or len(repeated) > 0.5 * len(own))
        assert row["kept"] <= (not row["base_failed"])
    assert quality.document_quality(empty).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    # Made up: 300 ordinary texts, and 20 with a symbol after every other word.
    plain = [(i, sentence(i, 80), "en", "web") for i in range(300)]
    noisy = [(1000 + i, sentence(i + 900, 80).replace(" ", " &&& "), "en", "web") for i in range(20)]
    found = quality.document_quality(spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in found.where("kept").collect()}
    assert len(kept) >= 298 and not any(i >= 1000 for i in kept)


def test_small_languages_are_judged_by_all_others(spark):
    """A language of 70 documents, ten of them full of symbols, beside a large one."""
    common = [(i, sentence(9000 + i, 60 + i % 40), "en", f"s{i % 2}") for i in range(400)]
    rare = [(1000 + i, sentence(7000 + i, 60 + i), "is", "s0") for i in range(60)]
    noisy = [(2000 + i, " ".join(f"{w}###" for w in sentence(8000 + i, 70).split()), "is", "s0") for i in range(10)]
    table = spark.createDataFrame(common + rare + noisy, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["kept"] for r in quality.document_quality(table).collect()}
    assert not any(found[r[0]] for r in noisy) and sum(found[r[0]] for r in rare) >= 58


def test_mix_reaches_targets(spark, docs, empty):
    made = [(i, sentence(i, 5 + i % 9), None, None if i % 5 == 0 else f"s{i % 5}", "x") for i in range(600)]
    table = spark.createDataFrame(made, SCHEMA)
    first, again = (sorted(mixing.document_mix(table).collect(), key=lambda r: r["doc_id"]) for _ in range(2))
    assert first == again and len(first) == 600
    total = sum(r["size"] for r in first)
    taken, target = Counter(), {}
    for row in first:
        assert row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    assert math.isclose(sum(target.values()), 1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert mixing.document_mix(docs).count() == docs.count() and mixing.document_mix(empty).count() == 0


def test_long_documents_are_likelier_to_be_taken(spark):
    """A document's odds of a further copy, over many seeds, grow as the root of its length."""
    made = [(i, " ".join("w" * (16 if i % 2 else 4)), "only") for i in range(400)]
    table, taken = spark.createDataFrame(made, "doc_id long, text string, source string"), Counter()
    for seed in range(8):
        for row in mixing.mixed(table, seed, share=0.4).where("copies = 1").collect():
            taken[row["size"]] += 1
    odds = {size: n / (8 * 200 - n) for size, n in taken.items()}
    assert 1.6 < odds[16] / odds[4] < 2.5


def test_filling_goes_on_until_nothing_fits(spark):
    made = [(i, " ".join("w" * 2 ** (i % 12)), "a" if i % 3 else None) for i in range(60)]
    mix = mixing.mixed(spark.createDataFrame(made, "doc_id long, text string, source string"), share=0.5).collect()
    for source in ("a", None):
        own = [r for r in mix if r["source"] == source]
        missing = own[0]["target"] - sum(r["copies"] * r["size"] for r in own)
        assert missing >= 0 and all(r["size"] > missing for r in own if r["copies"] == 0)


def test_targets_are_capped_and_reshared(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 50), (None, 400)]
    found = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights, target = {"a": 3, "b": 1, "c": 2, None: 3}, dict.fromkeys(dict(sizes), 0.0)
    left, free = 1.5 * 1550, set(weights)
    while left > 1e-9:  # share by weight, cut at twice the size, share the rest again
        share = left / sum(weights[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weights[s]
            if target[s] >= 2 * dict(sizes)[s]:
                left += target[s] - 2 * dict(sizes)[s]
                target[s] = 2 * dict(sizes)[s]
                free.discard(s)
    assert all(math.isclose(found[s], target[s]) for s in target)


def test_changed_questions_are_found_if_their_slots_agree(spark, empty):
    # Made up questions.
    items = [(1, "Anna buys 3 apples for 2 dollars and gives Tom 3 of them, how many are left"), (2, None), (3, "too short")]
    texts = [
        (1, "Now. Maria buys 5 apples for 7 dollars and gives Ben 5 of them, how many are left? Next."),
        (2, "Now. Maria buys 5 apples for 7 dollars and gives Ben 6 of them, how many are left? Next."),
        (3, None),
        (4, "too short"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (4, 3)]
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


# Made-up questions; {a} and {b} are people, {x}, {y} and {z} numbers.
QUESTIONS = [
    "{a} has {x} apples. {a} buys {y} more. How many apples does {a} have?",
    "{a} walks {x} km on Monday and {y} km on Tuesday. How far does {a} walk on both days?",
    "{a} is {x} years old. {b} is {y} years older. How old will {b} be in {z} years?",
    "{a} and {b} share {x} marbles. {b} loses {y} of his own. How many are left between {a} and {b}?",
    "A train leaves with {x} people. {y} get off and {z} get on. {a} counts them. What number does {a} write down?",
    "{a} kaufte {x} Hefte. {b} kaufte {y} Hefte mehr als {a}. Wie viele Hefte kaufte {b}?",
]
OTHERS = [  # alike in subject or form, but other questions
    "Maria has 3 apples. Her brother ate 2 of the pears. How many pears does Ben want?",
    "Ben walks 4 km to school every morning and takes the bus home. How far is the lake from there?",
    "Maria is 9 years old. She has lived in Rome since 1990. How old is the town hall in Rome?",
    "Most people have apples. Many buy more. Nobody knows how many apples a tree can have.",
]


def test_questions_are_found_under_other_names_and_numbers(spark):
    items = [(i, q.format(a="Maria", b="Ben", x=3, y=2, z=7)) for i, q in enumerate(QUESTIONS)]
    texts = [(i, "Some words first. " + q.format(a="Oluwaseun", b="Ксения", x=14, y=5, z=31) + " And some after.") for i, q in enumerate(QUESTIONS)]
    texts += [(100 + i, text) for i, text in enumerate(OTHERS)] + [(200, " ".join(OTHERS) * 2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(len(items))]


def test_leaking_documents_go_with_or_without_an_id(spark, empty):
    question = QUESTIONS[0].format(a="Maria", x=3, y=2)
    texts = [(1, question, "a"), (None, "Then: " + question, "b"), (None, OTHERS[3], "c"), (2, OTHERS[0], "d"), (1, question, "e"), (3, None, "f"), (4, "Is it 5 or 6?", "g"), (5, "It is 5 or 6.", "h")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, leaking string")
    benchmark = spark.createDataFrame([(None, question), (8, "is it 5 or 6"), (9, ""), (10, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs.where("doc_id is not null"), benchmark)
    assert sorted((r["doc_id"], r["item_id"] or -1) for r in found.collect()) == [(1, -1), (1, -1), (4, 8)]
    kept = decontamination.remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["leaking"] for r in kept.collect()) == ["c", "d", "f", "h"]
    assert decontamination.remove_leaks(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.remove_leaks(empty, benchmark).count() == 0


def test_surrogates_keep_identity_and_format(spark, empty):
    # Made-up people and numbers.
    text = "Dr. Anna Berger met Carlos Ruiz. Berger: anna.b77@mail2.example.com, +1 (663) 555-6869, 233.233.171.252, 4111111111111111."
    table = spark.createDataFrame([(1, text, "a"), (2, "Mr. Ruiz called Anna Berger", "b"), (3, None, "c"), (4, "", "d")], "doc_id long, text string, row string")
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(table, "key").collect()}
    new = found[1]["text"]
    assert not any(x in new for x in ("Anna", "Berger", "Carlos", "Ruiz", "b77", "555-6869", "233.233", "4111111111111111"))
    first, last = re.match(r"Dr\. (\w+) (\w+) met (\w+) (\w+)\. \2: ", new).group(2, 4)
    assert first != last and found[2]["text"].startswith(f"Mr. {last} called ") and found[2]["text"].endswith(first)
    card = re.search(r"\d{16}", new)[0]
    assert surrogates.luhn_digit(card[:-1]) == card[-1] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
    assert found[3]["text"] is None and found[4]["text"] == "" and found[1]["row"] == "a"
    assert surrogates.replace_personal_data(empty, "key").count() == 0


@pytest.mark.parametrize(
    ("item", "text"),
    [
        # Made-up questions: one number in two roles, and a long passage with one value changed.
        ("A shop sells 2 apples for 2 dollars, how much is one", "A shop sells 3 apples for 5 dollars, how much is one"),
        ("A shop sells 2 apples and 2 pears a day, how many in all", "A shop sells 3 apples and 5 pears a day, how many in all"),
        ("In 1900 the town had 40 houses, 12 shops and 3 mills; in 1900 the mayor was Berger", "In 1900 the town had 40 houses, 12 shops and 3 mills; in 1901 the mayor was Berger"),
    ],
)
def test_leaks_with_numbers_in_several_roles(item, text):
    words = decontamination.template(item)
    assert words == decontamination.template(text)
    places = {i: [i] for i in range(len(words) - 4)}
    assert decontamination.consistent(places, decontamination.slots(item), words, decontamination.slots(text), 5)


# Made-up people.  None of the first names or surnames is in the lists; all but the last two stand in a context that shows a name.
UNLISTED = [
    ("My name is {}.", "Xolani Zwide"),
    ("Best regards,\n{}", "Tavish Orrin"),
    ("From: {} <q@example.org>", "Quillon Ferrax"),
    ("When {} said so, the Supreme Court said no.", "Ysolde Marchbanks"),
    ("Later {}, 34, moved out.", "Ottoline Vesey"),
    ("Ich heiße {} und wohne hier.", "Gerlinde Pfahl"),
    ("Меня зовут {}.", "Ярополк Берёзов"),
    ("我叫{}。", "诸葛亮"),
    ("मेरा नाम {} है", "गोपाल"),
    ("Then {} (born 1950) left.", "Caoimhe Drennan"),
    ("We met {} at the harbour.", "Evadne Thrupp"),
    ("The house of {} is old.", "Ludovic Zamoyl"),
]


def test_people_are_found_without_titles():
    # Made-up people.
    for name in ("Jennifer Smith", "William Brown", "Fatima Khan", "Μαρία Παπαδοπούλου", "فاطمة الزهراني"):
        text = f"Yesterday {name} went home."
        assert " ".join(text[i:j] for i, j, _ in surrogates.entities(text)) == name
    for text in ("In May the White House told the New York Times.", "Dear Customer, I am German.", "The Supreme Court said no."):
        assert surrogates.entities(text) == []
    found = 0
    for frame, name in UNLISTED:
        text = frame.format(name)
        found += " ".join(text[i:j] for i, j, kind in surrogates.entities(text) if kind == "surname") == name
    assert found >= 10  # nothing tells the last two from places


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    log = [
        (1, 0, 0, "message", "user", "hi"),
        (1, 1, 1, "delta", "assistant", "Hel"),
        (1, 1, 2, "delta", None, "lo"),
        (1, 0, 3, "edit", None, "hi there"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 6, "delta", None, "!"),
        (1, 1, 5, "delta", None, "Hey"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string")
    found = {r["message"]: (r["role"], r["text"]) for r in chat.final_messages(events).collect()}
    assert found == {0: ("user", "hi there"), 1: ("assistant", "Hey!")}


def test_formatting_reads_back_exactly(spark):
    # Made-up turns with marks, backslashes and repeated turn numbers.
    turns = [(1, 0, "user", r"\</turn> <turn>\\"), (1, 1, "assistant", "a</role>\nb\\"), (1, 1, "assistant", None), (2, None, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    order = [turns[0], turns[2], turns[1]]
    assert found[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for *_, r, t in order).encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"a</role>\nb\\").hexdigest() and found[1]["loss_chars"] == 11
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)


@pytest.mark.parametrize("known", [2**19, 50])
def test_unigram_scores_are_exact_and_the_model_normalised(docs, rows, known, monkeypatch):
    import numpy as np

    monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
    texts = {r[0]: language_model.tokens((r[1] or "").encode()) for r in rows}
    counts = Counter(w for i, own in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total = sum(counts.values())
    for row in language_model.scored(docs).collect():
        own = texts[row["doc_id"]]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(row["base_score"], expected, rel_tol=1e-9) and row["score"] < 0
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
    model = language_model.Model.unpack(language_model.start_model(np.full(language_model.CLASSES, 1 / language_model.CLASSES)))
    chances = [np.exp(model.log_probabilities(np.array([5, 9, i])))[-1] for i in range(language_model.CLASSES)]
    assert math.isclose(sum(chances), 1, rel_tol=1e-4)


def test_the_model_learns_which_rare_words_follow_each_other(spark):
    # Made-up words in fixed pairs, all with one ending; each is about 1 in 1,200 tokens.
    import random

    pick = random.Random(1)
    texts = [[pick.randrange(600) for _ in range(100)] for _ in range(1200)]
    rows = [(i, " ".join(f"a{x}xx b{x}xx" for x in text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [r for r in language_model.scored(docs).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert found and gain > 1  # all words end alike, so endings tell nothing


def test_a_training_step_adds_up_the_steps_of_its_tokens():
    import numpy as np


    shares = 1 / np.arange(1, 401)
    shares /= shares.sum()
    parts = language_model.start_model(shares)
    above, side, depth = parts[:3]
    assert shares @ depth < 3  # of some 7 forks a token, few are computed for it alone
    texts = [np.random.default_rng(i).choice(400, size, p=shares) for i, size in enumerate((1, 2, 300, 7))]
    ids, begins = np.concatenate(texts), np.array([0, 1, 3, 303])
    trainer = language_model.Trainer(parts)
    ((_, line, places),) = language_model.lines(ids, begins, 400)
    trainer.learn(ids, line, places)

    old = parts[-1].astype(float)
    steps, uses = np.zeros_like(old), np.zeros(len(old))
    chances = []
    for text in texts:
        for i, leaf in enumerate(text):
            before = [text[i - j] if i >= j else 400 for j in range(1, 5)]
            total = sum(old[b] * w for b, w in zip(before, old[-4:], strict=True))
            total[-1] = 1
            up, at, chance = np.zeros(len(total)), leaf, 0.0
            while above[at] < 800:
                fork = above[at]
                right = 1 / (1 + math.exp(-side[at] * (total @ old[fork])))
                chance += math.log(right)
                up += side[at] * (1 - right) * old[fork]
                steps[fork] += side[at] * (1 - right) * total
                uses[fork] += 1
                at = fork
            up[-1] = 0
            for j, b in enumerate(before):
                steps[b] += up * old[800 + j]
                steps[800 + j] += up * old[b] / len(ids)
                uses[b] += 1
            chances.append(chance)
    uses[-4:] = 1
    assert np.array_equal(trainer.uses, uses)
    assert np.allclose(trainer.model.numbers, old + 0.1 * steps / np.sqrt(1e-3 + steps**2), atol=1e-5)
    assert np.allclose(language_model.Model.unpack(parts).log_probabilities(ids, begins), chances, atol=1e-4)


def test_few_enough_words_are_frequent(spark):
    counts = spark.createDataFrame([(str(i), n) for i, n in enumerate([900, 70, 70, 9, 3, 3, 3, 1, 1])], "word string, n long")
    found = [language_model.least_frequent(counts, most) for most in (0, 1, 2, 3, 6, 7, 100)]
    assert found == [2**63 - 1, 900, 900, 70, 9, 3, 1]


def test_license_notices(spark, docs):
    # Made-up texts around real notices.
    texts = [
        (1001, "x\nThis program is under the GNU Lesser General Public License v2.1 or later.\n\nHe went home."),
        (1002, "Released under the MIT License."),
        (1003, "My driving license expired; the MIT campus is nice"),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.license_notices(table).collect()]
    assert sorted(found) == [(1001, 1, "LGPL"), (1002, 0, "MIT")]


# Usual file headers, wrapped as in source files; their sentences are not among the training sentences.
HEADERS = {
    ("Apache-2.0",): """/*
 * Licensed to the Foundation under one or more agreements, and to You under the Apache
 * License, Version 2.0 (the "License").
 */""",
    ("MIT",): """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction""",
    ("BSD",): """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:""",
    ("GPL",): """dnl This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
dnl Public License as published by the Free Software Foundation""",
    ("MPL-2.0",): """-- This Source Code Form is subject to the terms of the Mozilla Public
-- License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    ("Apache-2.0", "MIT"): "This crate is dual-licensed under MIT or Apache-2.0, at your option.",
}


@pytest.fixture(scope="module")
def families_in():
    """The families of the notices in a text, by a classifier that has seen little ordinary text."""
    from dnsstats.llm.blocks import WordHashes

    model = licenses.train(["He went home and had dinner with his family.", "The weather was fine in the north."] * 50)
    hashes = WordHashes()
    known = licenses.wordings(hashes)
    return lambda text: {f for _, f, _ in licenses.notices(text.encode(), model, known, hashes, least=0.5)}


def test_wrapped_and_double_notices_are_found(families_in):
    for families, text in HEADERS.items():
        assert families_in(f"import os\n{text}\nx = 1") == set(families)
    apart = "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted"
    assert "BSD" not in families_in(apart)


@pytest.mark.parametrize(
    "text",
    [
        # None of these licences is among those that the classifier learns from.
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
)
def test_notices_of_other_licences_are_unknown(families_in, text):
    assert families_in(text) == {"unknown"}


@pytest.mark.parametrize(
    "text",
    [
        "This book does not use the MIT License",
        "The MIT License is a permissive licence created at a university",
        "The GNU General Public License was written by a programmer in 1989.",
        "Two lawyers explained the Mozilla Public License to the audience.",
        " \n\n",
        "",
    ],
)
def test_mentions_of_licences_are_no_notices(families_in, text):
    assert families_in(text) == set()


def test_a_notice_deep_in_a_long_paragraph_is_found(families_in):
    before, after = sentence(31, 9_000), sentence(32, 9_003)
    assert families_in(f"{before} Released under the MIT License. {after}") == {"MIT"}
    assert families_in(f"{before} {after}") == set()


def test_empty_tables_have_no_notices(empty):
    assert licenses.license_notices(empty).count() == 0


@pytest.mark.parametrize(
    "text, found",
    [
        # Made-up numbers and addresses.
        ("In 1990 1995 2000 and on pages 120-135 2019, ISBN 978-0-306-40615-7.", []),
        ("At 12:30:45 the ratio was 3::4, or 10.5 of 2000-01-02 03:04.", []),
        ("Call 555-1234 or phone: 5551234567.", ["555-1234", "5551234567"]),
        ("Tel. +49 30 1234567, (030) 123 4567, 555-123-4567", ["+49 30 1234567", "(030) 123 4567", "555-123-4567"]),
        ("from fd12:77::e43d and 10.1.2.3", ["fd12:77::e43d", "10.1.2.3"]),
    ],
)
def test_numbers_that_are_personal_data(text, found):
    assert [text[i:j] for i, j, _ in surrogates.entities(text)] == found


def test_an_address_in_any_case_has_one_surrogate_and_no_key_is_built_in(spark):
    table = spark.createDataFrame([(1, "John@x.com fd12::1"), (2, "john@X.com fd12::1")], "doc_id long, text string")
    first, second = (r.text for r in surrogates.replace_personal_data(table).orderBy("doc_id").collect())
    assert first == second and "x.com" not in first and surrogates.is_ipv6(first.split()[1])
    assert surrogates.replace_personal_data(table).orderBy("doc_id").first().text != first
