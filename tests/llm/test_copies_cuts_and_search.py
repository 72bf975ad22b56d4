"""Exact duplicates, fill-in-the-middle cuts and lexical search against plain Python. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import exact_duplicates, fill_in_middle, lexical_search

DOCS = "doc_id long, text string, lang string, _key string, part long, size long"


def frame(spark, rows):
    """Documents with columns whose names the jobs might want to use."""
    return spark.createDataFrame([(i, text, "en", "x", 1, 2) for i, text in rows], DOCS)


# ---------------------------------------------------------------- exact duplicates
SPACE = re.compile(r"[\x20\x09-\x0D]")


def groups_of(rows):
    texts = {}
    for i, text in rows:
        texts.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    out = {}
    for text, members in texts.items():
        for _, i in members:
            keep = min(members)[1]
            out[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("part_bytes", [exact_duplicates.PART_BYTES, 20_000])
def test_exact_duplicates_equal_plain_python(spark, monkeypatch, part_bytes):
    """With small parts, the largest groups are spread over many of them."""
    monkeypatch.setattr(exact_duplicates, "PART_BYTES", part_bytes)
    pick = random.Random(3)
    base = ["one two", "one  two\n", "onetwo", "One two", " one two", "ünï code", "x" * 50_000, None, "", " \t\x0b", "a\x1fb", "ab"]
    rows = [(i, pick.choice(base)) for i in range(1, 200)] + [(i, pick.choice(["hot text", "hot  text", "hot text "])) for i in range(200, 500)]
    pick.shuffle(rows)
    found = exact_duplicates.exact_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == groups_of(rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (None, "c"), (None, "c"), (2, "a  b"), (3, None), (4, "")]
    left = exact_duplicates.remove_exact_duplicates(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "lang", "_key", "part", "size"]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "c"), (2, "a  b"), (3, "")]
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0


# ---------------------------------------------------------------- fill in the middle
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
ODD_TEXTS = ["", "a", "ab", "é", "a é", "@[`{AZaz", "abcdefgh", "abcdefghi", "1234567", "日本語 text\n", "\x00\x7f\x80", "👍🏽 ok", "z" * 5000, "wörd " * 3000]


def test_unit_ends_equal_a_regular_expression():
    pick = random.Random(8)
    texts = ODD_TEXTS + ["".join(pick.choice("abzAZ@[`{ 0é日👍\n") for _ in range(pick.randrange(60))) for _ in range(400)]
    for text in texts:
        units, ends = fill_in_middle.Units(text.encode()), [0]
        for match in UNIT.finditer(text):
            ends.append(len(text[: match.end()].encode()))
        assert units.count == len(ends) - 1
        assert [units.end_of(k) for k in range(len(ends))] == ends


def test_rearranged_texts_equal_plain_python_and_can_be_restored(spark):
    texts = [None, "has <M> already", *ODD_TEXTS, *(f"text no {i}: <<P S> {'w' * (i % 9)}, ende." for i in range(300))]
    rows = list(enumerate(texts))
    docs = fill_in_middle.fill_in_middle(frame(spark, rows))
    back = docs.select("*", fill_in_middle.restored(docs["output"], docs["form"]).alias("back")).collect()
    assert len(back) == len(rows) and {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        text = texts[r.doc_id] or ""
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        units = UNIT.findall(text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}") if h[3] % 100 >= 20 else ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        sizes = (len(prefix), len(middle))
        if not text or "<M>" in text or h[2] % 100 >= 90:
            want, sizes = ("plain", text), (None, None)
        assert (r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars, r.back) == (len(units), *want, *sizes, text)
    assert fill_in_middle.fill_in_middle(frame(spark, [(None, "ab cd"), (None, "ab cd")])).distinct().count() == 1


# ---------------------------------------------------------------- lexical search
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(docs, items, k):
    counts = {i: Counter(terms(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    number, length = len(counts), sum(c.total() for c in counts.values())
    out = set()
    for item, text in items:
        words = set(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for c in counts.values()) + 1))) for t in words}
        scores = []
        for i, c in counts.items():
            m = 100 - 50 + 50 * c.total() * number // length
            score = sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("queries", [lexical_search.QUERIES, 7])
def test_search_equals_ranking_every_document(spark, monkeypatch, queries):
    """Many documents tie, some are empty or very long; small turns and tables make several searches of them."""
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    monkeypatch.setattr(lexical_search, "CELLS", 5_000)
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", 0.3)
    pick = random.Random(6)
    words = [f"w{i}" for i in range(150)] + ["Ünï", "日本", "x9", "A", "a"]
    prose = lambda n: pick.choice([" ", "-", "\n"]).join(words[int(len(words) * pick.random() ** 2)] for _ in range(n))
    docs = [(i, prose(pick.randrange(1, 60))) for i in range(600)]
    docs += [(600 + i, docs[5][1]) for i in range(90)] + [(700, None), (701, ""), (702, " -- "), (703, prose(9_000)), (704, "W1_w2")]
    items = [(i, prose(pick.randrange(1, 20))) for i in range(20)] + [(20, docs[5][1]), (21, None), (22, "nowhere"), (23, "w3 nowhere")]
    found = lexical_search.best_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 12)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items, 12)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.best_documents(frame(spark, []), items).count() == 0
    assert lexical_search.best_documents(frame(spark, [(1, "a")]), items.limit(0)).count() == 0
