"""Removal of personal data. All names, addresses and numbers here are made up
for these tests."""

import random
import re
from hashlib import sha256

from touchline.llm.disclosure import personal_data, personal_data_report, sanitised

CARD = "4111 1111 1111 1111"


def plainly(text):
    """The same, straight from the definitions, with slow patterns."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_forms_equal_their_definitions():
    rng = random.Random(4)
    parts = ["a", "@", ".", "b.c", "1", "25", "300", "0", "+", "-", " ", "(", ")", "_", "%", "é", "\n", CARD, "+1 (202) 555-0143",
             "10.0.0.1", "jo@x.example.com", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal_data(text) == plainly(text), text


def test_long_texts_take_no_longer_than_they_are():
    for part in ("a", "1", "1.", "a@", "a.", "+1", "1 ", "-", "+1("):
        personal_data(part * 300_000)


def corpus():
    """40 texts that mention a phone number beside the name Zorblatt, which few
    others do, 30 copies of a text with a mail address, and plain ones."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(150)]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    texts = [f"{some(40)} call Zorblatt at +1 (202) 555-0143 {some(40)}" for _ in range(40)]
    texts += [f"{some(20)} zorblatt came {some(20)}" for _ in range(5)]
    texts += [f"{some(9)} uniquely made {some(9)} jo@x.example.com {some(9)} sentence"] * 30
    return texts + [some(60) for _ in range(200)] + [None, "", f"card {CARD}", "zorblatt ẞİ zorblatt"]


def test_terms_that_reveal_an_entity(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id bigint, text string, spans string, k1 int")
    got = {r.doc_id: r for r in sanitised(docs).collect()}
    assert len(got) == len(texts) and all((r.spans, r.k1) == ("x", 7) for r in got.values())
    for i, text in enumerate(texts):
        row = got[i]
        base = [(s.kind, s.start, s.end) for s in row.spans_ if s.kind != "term"]
        assert base == personal_data(text or "")
        terms = {text[s.start:s.end].lower() for s in row.spans_ if s.kind == "term"}
        assert ("zorblatt" in terms) == ("zorblatt" in (text or "").lower())
        assert terms <= {"zorblatt", "call", "at"}, terms        # copies of one text make no term
        if text is None:
            assert row.text is None
        else:
            assert "zorblatt" not in row.text.lower() and "555" not in row.text and "@" not in row.text
    assert got[0].text.count("z*") == 1 and "<PHONE>" in got[0].text


def test_query(spark, scratch):
    texts = corpus()
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = personal_data_report(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = plainly(texts[row.doc_id] or "")
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert row.base_sha256 == sha256(spans.encode()).hexdigest()
        assert row.spans.startswith(spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in base) for kind in ("email", "ip", "card", "phone")]


def test_empty(spark):
    assert sanitised(spark.createDataFrame([], "text string")).collect() == []
    assert [tuple(r) for r in sanitised(spark.createDataFrame([(None,), ("",)], "text string")).orderBy("text").collect()] == [(None, []), ("", [])]
