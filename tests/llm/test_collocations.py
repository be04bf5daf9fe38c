"""Collocations against a plain count of every phrase, on rows made up here."""

import random
import re
from collections import Counter, defaultdict

from touchline.llm.collocations import collocations, document_collocations

SCHEMA = "text string, lang string, N bigint, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, longest, at_least, inside_pct, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for m in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        scored = []
        for p, a in candidates.items():
            if any(100 * b >= inside_pct * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up(n=300, seed=5):
    rng = random.Random(seed)
    words = ["New", "york", "city", "ÉTÉ", "été", "of", "the", "a\xa0b", "x.", "\n", "\t", "!", "𝒳", "ﬁ"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "fr", None, "und", ""]), 1, "p")
            for _ in range(n)]
    return rows + [(None, "en", 1, None), ("", None, None, None), ("of the " * 5000, "en", 1, "p")] + rows[:40]


def test_equals_a_plain_count(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for longest, at_least, inside_pct, top in [(3, 10, 50, 2000), (2, 3, 50, 15), (4, 5, 80, 2000)]:
        got = sorted(tuple(r) for r in collocations(docs, longest, at_least, inside_pct, top).collect())
        assert got == by_hand(rows, longest, at_least, inside_pct, top)
        assert got


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    many = 3_000_000_000
    row = spark.range(1).select(F.lit(many).cast("decimal(38,0)").alias("a"))
    assert row.select(F.expr("a * a * 1000000 div (a * a)")).first()[0] == 1_000_000


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([("one two", "en", 1, "p")], SCHEMA)).collect() == []


def test_query_reads_whole_documents(spark, scratch):
    rows = made_up(200, 6)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in document_collocations(spark, scratch).collect())
    assert got == by_hand(rows, 3, 10, 50, 2000)
