"""Spans of personal data against plain regular expressions. All identifiers here are made up."""

import hashlib
import random
import re

from parvis.llm import personal_data as P

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def _expected(text):
    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_base_spans_match_regular_expressions(spark):
    rnd = random.Random(9)
    parts = ["a.b@c.de", "@", ".", "x_y@z-1.org.uk", "é", "\U0001F600", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.256",
             "001.2.3.4", "+1 (555) 010-9999", "+", "+49", "..", "-", "\n", "7", "a", "%", "5500000000000004", "(", "@b.c"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(14))) for _ in range(1500)]
    texts += [None, "", "9" * 60_000, "a" * 60_000, "a." * 30_000 + "@", "1." * 30_000, "+1" + " (" * 30_000, "x@y" + ".z" * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a@b.c", 1)], "id long, text string, key int")
    got = {r.id: [tuple(x)[:3] for x in r.base] for r in P.personal_data(docs.select("id", "text")).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)} | {None: [("email", 0, 5)]}


def test_patterns_discover_other_identifiers(spark):
    seeds = [(i, f"Write to us. Contact: person{i}@example.org for the rest of the day") for i in range(8)]
    rows = seeds + [(20, "Contact: AB 1234567 today"), (21, "the 1234567 people of the town"), (22, "Contact: nobody")]
    got = {r.id: [x.text for x in r.found] for r in P.personal_data(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got[21] == got[22] == got[0] == []
    assert P.personal_data(spark.createDataFrame(seeds + [(20, "Contact: AB1234567 today")], "id long, text string")).where(
        "id = 20").first().found[0].text == "AB1234567"


def test_keys_reveal_where_others_stand(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(9)]
    rows = [(i, f'some text {i} token = "{k}" and more') for i, k in enumerate(keys)]
    rows += [(20, 'other text TOKEN = "Zk93hs72Lw5510xQv8" here'), (21, "Zk93hs72Lw5510xQv8 without a context"), (22, "no token here")]
    got = {r.id: [x.text for x in r.found] for r in P.personal_data(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got == {i: [k] for i, k in enumerate(keys)} | {20: ["Zk93hs72Lw5510xQv8"], 21: [], 22: []}


def test_texts_with_many_matches(spark):
    text = " ".join(f"person{i}@example.org" for i in range(12_000))
    row = P.personal_data(spark.createDataFrame([(1, text)], "id long, text string")).first()
    assert [tuple(x)[:3] for x in row.base] == _expected(text)


def test_uses_in_plain_documents_count_against_a_pattern(spark):
    rows = [(i, f"write to person{i}@example.org today") for i in range(8)] + [(20, "up to 1234567 people")]
    plain = [(100 + i, "from here to there") for i in range(40)]
    found = lambda docs: P.personal_data(spark.createDataFrame(docs, "id long, text string")).where("id = 20").first().found
    assert [x.text for x in found(rows)] == ["1234567"] and found(rows + plain) == []


def test_query_covers_every_document(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = P.document_personal_data(spark, sf0001).collect()
    assert len(rows) == len(docs) and sum(r.n_email for r in rows)
    for r in rows:
        want = [":".join(map(str, s)) for s in _expected(docs[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r.spans.split(",")[:len(want)] == want or not want


def test_empty_table(spark):
    assert P.personal_data(spark.createDataFrame([], "id long, text string")).count() == 0
