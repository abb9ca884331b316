"""Language identification, boilerplate, token counts, shards and the pipeline.

All texts are made up for the test.
"""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
from snaprank.llm.language import identify_languages, language_samples, phrase_bits
from snaprank.llm.line_dedup import without_boilerplate
from snaprank.llm.sharding import balanced_shards, document_shards
from snaprank.llm.token_counts import WORD_MARK, token_counts, vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def phrases(text, sample):
    """Greedy parse: each phrase is the longest run that the sample contains."""
    low = lambda s: "".join(c.lower() if c.isalpha() else "\0" for c in s)
    text, sample, n = low(text), low(sample), 0
    while text:
        size = max((k for k in range(len(text) + 1) if text[:k] in sample), default=0)
        text, n = text[max(size, 1):], n + 1
    return n


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choices("abC d", k=n))
    for _ in range(50):
        sample, texts = draw(80), [draw(rng.randrange(1, 200)) for _ in range(5)] + ["xyxx", ""]
        bits = phrase_bits([t.encode() for t in texts], sample) / math.log2(len(sample))
        for text, found in zip(texts, bits, strict=True):
            # An unknown symbol at the very end needs no phrase of its own.
            assert phrases(text, sample) - 1 <= round(found) <= phrases(text, sample) + 0


def test_phrases_cross_the_borders_of_stretches():
    rng = random.Random(11)
    draw = lambda n: "".join(rng.choices("abC d", k=n)).encode()
    sample = draw(300).decode()
    texts = [draw(rng.randrange(300)) for _ in range(50)] + [b"", b"a" * 3000, sample.encode() * 9]
    whole = phrase_bits(texts, sample, stretch=4000)
    for stretch in (1, 7, 64, 1024):
        assert (phrase_bits(texts, sample, stretch=stretch) == whole).all()


def test_samples_are_whole_texts(spark, documents):
    texts = [f"text {i} " + "word " * (i * 20) for i in range(60)]
    docs = documents([(t, "aa", None) for t in texts] + [("long " * 20_000, "bb", None), ("l " * 60_000, "bb", None)])
    samples = language_samples(docs.union(docs), documents=10, chars=9_000)
    parts = samples["aa"].split("\n")
    assert 1 < len(parts) <= 10 and set(parts) <= set(texts) and len(samples["aa"]) <= 9_010
    assert samples["bb"] == "long " * 20_000


def test_held_out_languages(spark, documents):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ein", "ung", "ge"], "cc": ["é", "ou", "tion", "la"]}
    make = lambda lang: " ".join(
        "".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(40))
    rows = [(make(lang), lang, "s") for lang in syllables for _ in range(40)]
    docs = documents(rows + [(None, "aa", "s"), ("", None, None), ("12 -", "bb", None)])
    docs = docs.selectExpr("*", "1 as lettered", "2 as score")
    samples = language_samples(docs.filter("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in identify_languages(docs, samples).collect()}
    assert [got[i]["lang_pred"] for i in range(120)] == [r[1] for r in rows]
    assert [got[i]["lang_pred"] for i in range(120, 123)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_languages(docs.limit(0), samples).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}


def test_boilerplate_is_kept_once(spark, documents):
    rng = random.Random(3)
    lines = [f"a line of some length {i}" for i in range(30)] + ["short", "", "  "]
    rows = [(rng.choice(["\n", "\r\n", "\t\n"]).join(rng.choices(lines, [1 / (i + 1) for i in range(33)], k=rng.randrange(9))),
             None, rng.choice(["s1", "s2", "s3", "s4", None])) for _ in range(60)]
    rows += [(None, None, "s1"), (rows[0][0] + "\n" + rows[0][0], None, "s9")]
    sites, first = defaultdict(set), {}
    for i, (text, _, site) in enumerate(rows):
        for at, line in enumerate((text or "").split("\n")):
            sites[line.strip()].add(site)
            first.setdefault(line.strip(), (i, at))
    drop = lambda i, at, line: line and len(sites[line]) >= 4 and first[line] != (i, at)
    expected = {
        i: None if text is None else "\n".join(
            line for at, line in enumerate(text.split("\n")) if not drop(i, at, line.strip()))
        for i, (text, _, _) in enumerate(rows)
    }
    docs = documents(rows).selectExpr("*", "1 as id", "2 as removed")
    got = without_boilerplate(docs, min_sites=4, keep=["removed", "lang"])
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert got.columns == ["doc_id", "text", "removed", "lang", "n_lines", "n_removed"]
    assert without_boilerplate(docs.limit(0)).count() == 0


def test_long_lines_need_fewer_sites(spark, documents):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, near, short = line("p", 51), line("n", 50), line("s", 5)
    rows = [(f"{passage}\n{near}\n{short}", None, "s1"), (f"{passage}\n{near}\n{short}", None, "s1"),
            (f"{near}\n{short}", None, "s2"), (f"{near}\n{short}", None, "s3")]
    got = {r["doc_id"]: r["text"] for r in without_boilerplate(documents(rows)).collect()}
    assert got == {0: rows[0][0], 1: short, 2: short, 3: short}


def tokens_of(word, pieces):
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        options = []
        for start in range(end):
            gain = pieces.get(word[start:end], 2 * min(pieces.values()) if end - start == 1 else None)
            if gain is not None:
                options.append((best[start][0] + gain, -(best[start][1] + 1)))
        score, tokens = max(options)
        best[end] = (score, -tokens)
    return best[len(word)][1]


def test_token_counts_equal_word_by_word_segmentation(spark, documents):
    with open(MODEL, "rb") as file:
        pieces = vocabulary(file.read())
    rng = random.Random(4)
    texts = ["".join(rng.choices("abehinorst é ", k=60)) for _ in range(25)]
    texts += [None, "", " ", "The 😀 Straße, 1234!", "ab" * 300, "数据处理 的" + "数据é" * 200]
    docs = documents(texts).selectExpr("*", "1 as n_words")
    expected = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected[i] = (len(words), sum(tokens_of(WORD_MARK + w, pieces) for w in words))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts(docs.union(docs), MODEL).collect()}
    assert got == expected
    assert token_counts(docs.limit(0), MODEL).count() == 0


def test_linked_documents_meet_in_even_shards(spark):
    links = [(i, i // 3 if i < 240 else None) for i in range(500)] + [(i, 999) for i in range(500, 700)]
    frame = spark.createDataFrame(links, "id long, hub long")
    rows = balanced_shards(frame.select("id"), frame, shards=7).collect()
    slots, shards_of = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        if links[row["id"]][1] is not None:
            shards_of[links[row["id"]][1]].add(row["shard"])
    assert sorted(map(len, slots.values())) == [100] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The hub of 200 needs two shards; every other one fits.
    assert [hub for hub, s in shards_of.items() if len(s) > 1] == [999]
    assert Counter(r["id"] for r in rows) == Counter(range(700))
    assert balanced_shards(frame.limit(0).select("id"), frame.limit(0)).count() == 0


def test_repeated_documents_are_dealt_once(spark, tmp_path, documents):
    texts = [f"text {i // 3} é" for i in range(200)] + [None, ""]
    docs = documents(texts)
    docs.union(docs.limit(30)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_shards(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == [
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    ]
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {5, 6}


def test_pipeline_keeps_one_of_each_and_drops_the_rest(spark, tmp_path, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeiourstln", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [text(80) for _ in range(20)]
    near = clean[0].rsplit(" ", 1)[0] + " changed"
    item = text(30)
    rows = [(t, "aa", f"s{i % 7}") for i, t in enumerate([*clean, clean[1], near, f"{text(50)} {item}", "123", None])]
    docs = documents(rows)
    docs.union(docs.limit(2)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(20))
    assert len({r["sequence_id"] for r in packed}) < 20
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_documents_without_labels_are_kept(spark, tmp_path, documents):
    docs = documents(["some words", "été", "12 -", "", None])
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}
