"""What the text jobs return of stored tables, against plain Python.

All texts, personal data and pages here are made up for the tests.
"""

import base64
import hashlib
import re

import pytest

from ledgerline.llm import personal_data, warc

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d // 5 + 2 * d % 10 for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_of_texts_with_thousands_of_numbers(spark, tmp_path):
    texts = [
        "é call +49 170 1234567, or 34, ip 10.0.0.1; " * 5000,
        "4111 1111 1111 1111, 12 x a@b.cd " * 129,
        "+49 30 1234567 x " * 128,
        "3 " * 9 + "a@b.c",
        None,
        "",
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.personal_data_digest(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, rule in RULES.items() for m in re.finditer(rule, text or "") if confirmed(kind, m.group())]
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest() and found[i].spans == written
        assert [found[i][f"n_{kind}"] for kind in RULES] == [sum(s[0] == kind for s in spans) for kind in RULES]


@pytest.mark.parametrize("pages", [[], [(4, "<p>é</p>"), (2, "<p>é</p>"), (9, None), (3, ""), (5, "z" * 2_000_000), (7, "<p>é</p>")]])
def test_archived_pages_give_full_lengths_of_revisits(spark, tmp_path, pages):
    spark.createDataFrame([(i, "http://a", html) for i, html in pages], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    want = {}
    for i, html in pages:
        data, first = (html or "").encode(), min(j for j, other in pages if (other or "") == (html or ""))
        want[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first)
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want and len(found) == len(want)


def test_addresses_of_stores():
    given = ["s3a://b/x:y", "wasbs://c@a/x", "dbfs:/work/x", "gs://b/x", "file:///tmp/x", "/tmp/x"]
    assert [warc.file_address(a) for a in given] == ["s3://b/x:y", "abfss://c@a/x", "/dbfs/work/x", "gs://b/x", "file:///tmp/x", "/tmp/x"]
