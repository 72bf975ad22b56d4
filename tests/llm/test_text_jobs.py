"""The text jobs against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, personal data and labels here are made up for the tests.
"""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import boilerplate, decontamination, graph, mixing, near_duplicates, nearest, personal_data, quality, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa") for b in ("ban", "dor", "fil", "gat", "hum", "jes", "kil")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def docs_of(spark, texts, extra=False):
    """Documents numbered from 1; ``extra`` adds a column whose name jobs might want to use."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"site{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", "doc_id AS _key", "'x' AS _lines", "1 AS copy_no", "2 AS n_removed_lines") if extra else df


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 120)
    long = prose(2, 20_000)
    return [base, base, base.replace("kaban", "zzz", 1), None, "", " \n\t", "one", long, long + " end", prose(3, 40), "aaaa " * 60, "aaaa " * 61, "ÄÖ ü " * 30, base[30:400]]


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rows = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert rows == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    edits = random.Random(5)
    family = prose(9, 150).split()
    texts = odd_texts + [" ".join(edits.choice(WORDS) if edits.random() < 0.03 else w for w in family) for _ in range(60)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs_of(spark, texts), shingle_words=4).collect()}
    sets = {}
    for i, t in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(got[i].n_shingles == len(s) and got[i].kept == (group[i] == i) for i, s in sets.items())


def test_texts_of_one_template_are_not_compared_in_all_pairs(spark, monkeypatch):
    """150 texts have 72% in common, so none is linked; one of them has a near copy."""
    template = " ".join(f"common{i}" for i in range(250))
    texts = [template + " " + " ".join(f"own{i}x{j}" for j in range(46)) for i in range(150)]
    texts.append(texts[76] + " end")
    compared = []
    confirm = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs_of(spark, texts)).collect()}
    assert got == {i: i for i in range(1, 151)} | {151: 77}
    assert sum(compared) < 20 * len(texts)


def test_copies_with_too_many_edits_are_not_compared_with_all_others(spark, monkeypatch):
    """100 copies with one edit are a group; 60 with six edits each share its buckets, but are linked with nothing."""
    family, edits = [f"common{i}" for i in range(150)], random.Random(6)

    def edited(name, n):
        changed = set(edits.sample(range(0, 150, 5), n))
        return " ".join(f"{name}x{i}" if i in changed else w for i, w in enumerate(family))

    texts = [edited(f"near{i}", 1) for i in range(100)] + [edited(f"far{i}", 6) for i in range(60)]
    compared = []
    confirm = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs_of(spark, texts), shingle_words=4).collect()}
    assert got == {i: 1 if i <= 100 else i for i in range(1, 161)}
    assert sum(compared) < 8 * len(texts), compared


def test_memberships_are_not_shuffled_to_find_shared_buckets(spark, monkeypatch):
    plans = {}
    store = near_duplicates.write_and_reread
    monkeypatch.setattr(near_duplicates, "write_and_reread", lambda df, job: plans.setdefault(job, df._jdf.queryExecution().executedPlan().toString()) and store(df, job))
    near_duplicates.near_duplicate_groups(docs_of(spark, [prose(1, 60), prose(1, 60) + " end"])).collect()
    assert "BroadcastHashJoin" in plans["shared_buckets"] and "hashpartitioning" not in plans["shared_buckets"]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (prose(i, 100) for i in range(50, 54))
    rows = [(1, one), (1, one), (1, one + " end"), (2, one), (None, one), (None, two), (None, two), (None, two + " end"), (1, three), (None, four), (3, ""), (3, "")]
    left = near_duplicates.remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    near = Counter((r.doc_id, r.text.removesuffix(" end")) for r in left)
    assert near == {(1, one): 1, (None, two): 1, (1, three): 1, (None, four): 1, (3, ""): 2}


def test_signatures_estimate_similarity():
    numbers = near_duplicates._mix(np.arange(3000, dtype=np.uint64))
    one, two = near_duplicates.superminhash([np.sort(numbers[:2000]), np.sort(numbers[1000:])], 196)
    assert abs((one == two).mean() - 1 / 3) < 0.12


def test_personal_data_equals_plain_search(spark):
    texts = ["mail a.b+c@x-y.co.uk, d@e.f_g@h.i @j a@b..c", "ip 1.2.3.4.5 and 256.1.1.1 or 010.0.0.255", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-0199 or +12", "ü ä +49 30 1234567 x", "iban GB82 WEST 1234 5698 7654 32", "1" * 30_000, "a" * 30_000 + "@", None, "", "my ssn 123-45-6789", "no 123-45-6789"]
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fine(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(x) <= 255 for x in match.split("."))
        luhn = lambda: sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or kind == "phone" and 9 <= len(digits) <= 15 or kind == "card" and 13 <= len(digits) <= 19 and luhn()

    rows = personal_data.find_personal_data(docs_of(spark, texts)).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in rows}
    for i, t in enumerate(texts, 1):
        searched = [] if t and len(t) > 9999 else [(k, m.start(), m.end()) for k, rule in rules.items() for m in re.finditer(rule, t or "") if fine(k, m.group())]
        assert [s for s in found[i] if s[0] in rules] == searched
    assert [s[0] for i in (6, 11, 12) for s in found[i]] == ["iban", "ssn"]


def test_account_numbers_end_before_the_text_after_them(spark):
    # Sample numbers made up for documentation, not real accounts.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Bitte", f"{german} DANKE 500 EUR", f"{german} {british} OK", f"{german}X", f"an {british}, Bitte"]
    found = {r.doc_id: [texts[r.doc_id - 1][s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r in personal_data.find_personal_data(docs_of(spark, texts)).collect()}
    assert found == {1: [german], 2: [german], 3: [german, british], 4: [], 5: [british]}


def test_widespread_lines_go_once_each(spark):
    rows = [(i, f"menu\n{prose(i, 5)}\n  menu \n\nrare {i % 2}", "en", f"s{i}", 0) for i in range(1, 13)] + [(20, None, None, None, None), (21, "", "en", "s1", 0)]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS _kept", "9 AS n_removed_lines")
    got = {r.doc_id: r for r in boilerplate.remove_widespread_lines(df, min_sites=10).collect()}
    assert got[1].text == rows[0][1] and got[2].text == f"{prose(2, 5)}\n\nrare 0" and got[2].n_removed_lines == 2 and got[2].n_chars == len(got[2].text)
    assert got[20].text is None and got[21].text == "" and len(got) == len(rows)


def test_items_are_found_with_other_numbers_and_names(spark):
    item = "A farmer named Kofi sells 12 baskets for 30 usd each and buys 4 km of rope from Abena before the market in Accra closes"
    swapped = item.replace("Kofi", "Maria").replace("12", "77").replace("Abena", "Jonas").replace("Accra", "Lima")
    texts = [prose(1, 50) + ". " + item + ". " + prose(2, 50), prose(3, 9) + "\n" + swapped, item[:40], prose(4, 200), None, "", "a b"]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = docs_of(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()} == {(1, 1), (2, 1)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6, 7}


def test_items_are_found_beside_text_of_the_same_form(spark):
    item = "What is 5 plus 5 and how did you get it"
    sums = " ".join(f"what is {n} plus {n + 5} then" for n in range(30))
    split = "How much is 5 plus 5 if Kofi has to add them in the head while the other children of the class are waiting"
    texts = [item + ". Now, what is 3 plus 8", sums + " " + item + " " + sums, item.replace("plus 5", "plus 6"), sums, split.replace("Kofi", "Maria Anna") + " " + split.replace("plus 5", "plus 6")]
    benchmark = spark.createDataFrame([(1, item), (2, split)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs_of(spark, texts), benchmark).collect()} == {(1, 1), (2, 1), (5, 2)}


def test_long_pieces_and_short_items_are_found(spark):
    item = " ".join(f"{w}{i}x" for i, w in enumerate(prose(77, 59).split()))
    words = item.split()
    piece, too_short = " ".join(words[5:50]), " ".join(words[5:30])
    broken = " ".join(w if i % 12 else "other" for i, w in enumerate(words[5:50]))
    texts = ["So " + piece + " and more", too_short, broken, "he said: Hello, big world! twice", "hello world big", "Hello big", None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, "hello big world"), (3, "Twice"), (4, ""), (5, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs_of(spark, texts), benchmark).collect()}
    assert found == {(1, 1), (4, 2), (4, 3)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs_of(spark, texts), benchmark).collect()} == {2, 3, 5, 6, 7, 8}


def test_mixture_meets_its_weights_and_repeats(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else "small", 10) for i in range(20_000)] + [(-1, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "0 AS copy_no")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    first, again = (mixing.mix_sources(df, weights).collect() for _ in range(2))
    count = Counter(r.source for r in first)
    assert abs(count["small"] - 10_000) < 500 and abs(count["big"] - 10_000) < 500 and sorted(first) == sorted(again)
    times = Counter(r.doc_id for r in first if r.source == "small")
    # A Poisson number of mean 5 is 0 with probability exp(-5).
    assert abs(2_000 - len(times) - 2_000 * np.exp(-5)) < 15
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_archive_round_trip_and_seek_table(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "z" * 3_000_000), (6, "http://e", "a\r\n\r\nb")]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/web")
    got = {r.page_id: r for r in warc.read_archive(index).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(got[page_id].payload) == (b"" if page_id == 2 else data)
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None}
    for bundle, frames in Counter((r.bundle, r.frame) for r in index.collect()).items():
        assert warc.read_seek_table(bundle[0])[bundle[1]][0] > 0 and frames


def test_neighbours_reach_the_recall(spark):
    random_ = np.random.default_rng(3)
    x = random_.normal(size=(3000, 16))
    x[1::3] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] + [1.0] * 15)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 100 = 0 OR vec_id = 1 OR vec_id > 5000")).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q, found in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5].tolist()) & set(found.values()))
    assert hits >= 0.9 * 5 * len(got) and max(got) < 5000 and [got[1][r] for r in range(1, 6)] == [4, 7, 10, 13, 16]
    assert nearest.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_quality_border_counts_every_value(spark):
    values = np.round(np.random.default_rng(3).normal(size=50_000), 3)
    stored = spark.createDataFrame([(v,) for v in values.tolist()], "value double")
    assert [quality.nth_smallest(stored, n) for n in (1, 777, 40_000, 50_000)] == [np.sort(values)[n - 1] for n in (1, 777, 40_000, 50_000)]


@pytest.mark.parametrize("good, poor", [(700, 9), (9, 700), (1, 1)])
def test_every_labelled_document_is_in_a_pair(spark, good, poor):
    rows = [(i, int(i < good), [float(i)]) for i in range(good + poor)]
    pairs = [(r.good[0], r.poor[0]) for r in quality.ranking_pairs(spark.createDataFrame(rows, "doc_id long, label int, x array<double>"), good, poor).collect()]
    assert len(set(pairs)) == len(pairs) and {p for pair in pairs for p in pair} == set(range(good + poor)) and all(g < good <= p for g, p in pairs)


def test_classifiers_on_held_out_rows(spark):
    rows, labels = [], []
    for i in range(600):
        toxic, poor = i % 4 == 0, i % 5 == 0
        text = prose(i, 90) + (" you wretched blockhead " if toxic else " ") + prose(i + 1000, 90)
        rows.append((i, text.replace(" ", " | ") if poor else text + ".", "en", "s", 0))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(9001, None, None, None, None), (9002, "", "en", "s", 0)]
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(9003, None, None)], "doc_id long, quality int, toxic int")
    held = {r.doc_id for r in docs.where(quality.fold(5) == 0).collect()}
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, marks).collect()}
    assert np.mean([(score[i] >= 0.5) == t for i, _, t in labels if i in held]) >= 0.95 and len(score) == 602
    vile, clean = prose(7001, 40) + " you wretched blockhead " + prose(7002, 40), prose(7003, 80) + "."
    shared = spark.createDataFrame([(i, t, "en", "s", 0) for i in (None, 9004) for t in (vile, clean)], docs.schema)
    left = toxicity.remove_toxic(docs.unionByName(shared), marks).where("doc_id IS NULL OR doc_id = 9004").collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, clean), (9004, clean)}
    score = {r.doc_id: r.score for r in quality.score_quality(docs, marks).collect()}
    assert np.mean([(score[i] >= 0.7) == q for i, q, _ in labels]) >= 0.95 and all(0 <= s <= 1 for s in score.values())
    assert toxicity.score_toxicity(docs, marks.limit(0)).count() == 602 and quality.score_quality(docs, marks.limit(0)).count() == 602


def test_columns_with_clashing_names_pass_through(spark, odd_texts):
    docs = docs_of(spark, odd_texts, extra=True)
    assert near_duplicates.remove_near_duplicates(docs).columns == docs.columns
    assert decontamination.remove_contaminated(docs, spark.createDataFrame([(1, prose(1, 120))], "item_id long, text string")).columns == docs.columns
    assert set(mixing.mix_sources(docs).columns) == set(docs.columns)
    assert set(boilerplate.remove_widespread_lines(docs).columns) == set(docs.columns)
    assert mixing.mix_sources(docs).count() >= 0 and boilerplate.remove_widespread_lines(docs).count() == len(odd_texts)
