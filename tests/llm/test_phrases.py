"""Collocations against a count of every phrase. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from snaprank.llm import phrases
from snaprank.llm.phrases import collocations


def expected(rows, min_count, longest, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        frequent = {phrase: count for phrase, count in f.items() if count >= min_count}
        found = []
        for phrase, a in frequent.items():
            size = len(phrase)
            inside = any(
                count >= a and any(longer[i : i + size] == phrase for i in range(len(longer) - size + 1))
                for longer, count in frequent.items() if len(longer) > size
            )
            if size > 1 and not inside:
                cuts = [(1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, size)]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result += [
            (lang, rank, phrase.decode(), -a, l, r, n, -score)
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
        ]
    return sorted(result)


def made_up_rows():
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "été", "x y", "\x00", "a.b", "to, be", "or\tnot", "\r\n"]
    rows = [(" ".join(rng.choices(words, rng.choices(range(1, 13), k=12), k=rng.randrange(60))), rng.choice(["en", "fr", None]))
            for _ in range(150)]
    return rows + [(None, "en"), ("", "en"), (" \t ", None), ("the " * 3000, "en"), ("k" * 100_000, "fr"), rows[0], rows[0]]


def test_phrases_equal_a_full_count(spark, documents):
    rows = made_up_rows()
    docs = documents([(text, lang, None) for text, lang in rows]).selectExpr("*", "1 as phrase", "2 as n", "3 as f")
    for bits in (phrases.BITMAP_BITS, 64):  # the second is too small to hold anything back
        found = collocations(docs, min_count=8, longest=4, top=30, bitmap_bits=bits)
        assert sorted(map(tuple, found.collect())) == expected(rows, 8, 4, 30)
    assert collocations(docs.limit(0)).count() == 0


def test_chunks_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 100)
    texts = ["a" * n for n in (10, 95, 300, 0, 20, 60, 40)] + ["one, two. three " * 50] * 2
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr", "en"] * 3), pa.array(texts)], names=["lang", "text"])
    chunks = list(phrases._chunks(batch))
    pieces = lambda texts: sorted(piece for text in texts for piece in re.split("[.,]", text) if piece)
    assert pieces(text.decode() for _, chunk in chunks for text in chunk) == pieces(texts)
    assert all(len(chunk) == 1 or sum(map(len, chunk)) <= 100 for _, chunk in chunks) and len(chunks) > 15


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3 * 10**12
    counts = [("x", n // 3), ("y", n // 3), ("x y", n // 3 - 1)]
    known = spark.createDataFrame([("en", p, f) for p, f in counts], "lang string, phrase string, f long")
    totals = spark.createDataFrame([("en", n)], "lang string, total long")
    candidates = known.filter("phrase = 'x y'").selectExpr("*", "2 as size")
    row = phrases._scored(candidates, known, totals).first()
    assert row.cut.score == 1000 * (n // 3 - 1) * n // (n // 3) ** 2


def test_seldom_phrases_are_not_spelled_out(spark, documents, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", 500)
    rng = random.Random(3)
    # Frequent words, but hardly a pair of them occurs twice, save for one.
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=40)) + ". new york" for _ in range(300)]
    docs = documents([(text, "en", None) for text in texts]).select("lang", "text").repartition(5)
    words = phrases.phrase_counts(docs, {1: None}).filter("f >= 10")
    bitmap = phrases.phrase_bitmap(docs, 2, phrases.word_bitmap(words), 10)
    found = phrases.phrase_counts(docs, {2: bitmap}).collect()
    assert words.count() == 302 and [tuple(row) for row in found] == [("en", 2, "new york", 300)]
