"""Find collocations: word sequences that occur far more often than their parts suggest.

Most phrases are seldom, so they are counted by a hash first: each task sorts the hashes of its
phrases and sends them, packed, to the task that sums up their range. Only phrases whose hash is
frequent are then counted by their words, which makes the counts exact.

A phrase is no more frequent than its parts, so each length is counted only where both parts that
are one word shorter are frequent. These are looked up in a bitmap of fixed size, which may let
others through but holds no frequent one back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.llm.words import mix, shingles
from snaprank.sources.storage import materialize

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Bits of the bitmap of frequent phrases; it has the same size for every corpus.
BITMAP_BITS = 1 << 26
#: Ranges of hashes that are summed up on their own.
RANGES = 1024
#: Phrases that a task counts by their hash before it sends them on.
COUNTED_TOGETHER = 1 << 22
#: Texts are counted together up to this size, and longer ones in parts that end with a piece.
CHUNK_BYTES = 6 << 20

#: Punctuation and line ends separate pieces, which no phrase crosses; a tab separates words.
_SEPARATORS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\x09", b"\n" * 10 + b" ")
_BORDER = b"\n"
_PIECE_END = re.compile(rb"[.,;:!?\x0a-\x0d]")


def _hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()], dtype=np.uint64)


def _marks(word_hashes: np.ndarray, size: int, lang: str) -> np.ndarray:
    """A hash of 32 bits of the `size` words from each position on."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    return (mix(shingles(word_hashes, size) ^ seed) >> np.uint64(32)).astype(np.uint32)


def _slots(marks: np.ndarray, bits: int) -> np.ndarray:
    """Place of hashes in a bitmap of so many bits, a power of two; it keeps their order."""
    return marks.astype(np.int64) * bits >> 32


def _frequent(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slots = _slots(marks, 8 * len(bitmap))
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts in order as numbers, -1 at the borders of pieces, and what they stand for."""
    joined = _BORDER.join(texts).lower().translate(_SEPARATORS).replace(_BORDER, b" \n ")
    found = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten().dictionary_encode()
    numbers = found.indices.to_numpy().astype(np.int64)
    for mark, number in ((_BORDER, -1), (b"", -2)):
        at = pc.index(found.dictionary, pa.scalar(mark, found.dictionary.type)).as_py()
        if at >= 0:
            numbers[numbers == at] = number
    return numbers[numbers != -2], found.dictionary


def _inside(numbers: np.ndarray, size: int) -> np.ndarray:
    """Whether the `size` words from each position on belong to one piece."""
    n = max(len(numbers) - size + 1, 0)
    borders = np.concatenate([[0], np.cumsum(numbers < 0)])
    return borders[size : size + n] == borders[:n]


def _spelled(numbers: np.ndarray, dictionary: pa.Array, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases of `size` words that start at the given positions, and how often each does."""
    # Number the distinct phrases, one word after another.
    phrase = np.zeros(len(at), np.int64)
    for k in range(size):
        phrase, _ = pd.factorize(phrase * len(dictionary) + numbers[at + k])
    counts = np.bincount(phrase)
    example = np.zeros(len(counts), np.int64)
    example[phrase] = at
    parts = [dictionary.take(pa.array(numbers[example + k])) for k in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", dictionary.type))
    return phrases.cast(pa.binary()).cast(pa.string()), counts


def _parts(data: bytes) -> Iterator[bytes]:
    at = 0
    while end := _PIECE_END.search(data, at + CHUNK_BYTES):
        yield data[at : end.end()]
        at = end.end()
    yield data[at:]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        for data in _parts(text.as_buffer().to_pybytes() if text.is_valid else b""):
            if sizes.get(lang, 0) + len(data) > CHUNK_BYTES and held.get(lang):
                yield lang, held.pop(lang)
                sizes[lang] = 0
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
    yield from held.items()


def phrase_counts(texts: DataFrame, bitmaps: dict[int, np.ndarray | None]) -> DataFrame:
    """How often phrases occur per language: lang, size, phrase, f.

    `texts` has the columns lang and text. `bitmaps` holds the bitmap of frequent phrases for each
    number of words that is asked for; others are not counted. Without a bitmap, all are."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, chunk in _chunks(batch):
                numbers, dictionary = _words(chunk)
                hashes = _hashes(dictionary)[numbers]
                for size, bitmap in shared.value.items():
                    chosen = _inside(numbers, size)
                    if bitmap is not None:
                        chosen &= _frequent(bitmap, _marks(hashes, size, lang))
                    phrases, counts = _spelled(numbers, dictionary, np.flatnonzero(chosen), size)
                    whole = pa.array([0, len(phrases)], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang], pa.string()), pa.array([size], pa.int32()),
                            pa.ListArray.from_arrays(whole, phrases),
                            pa.ListArray.from_arrays(whole, pa.array(counts, pa.int64())),
                        ],
                        names=["lang", "size", "phrase", "n"],
                    )

    counted = texts.mapInArrow(run, "lang string, size int, phrase array<string>, n array<bigint>")
    phrases = counted.select("lang", "size", F.inline(F.arrays_zip("phrase", "n")))
    return phrases.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("f"))


def word_bitmap(words: DataFrame, n_bits: int = BITMAP_BITS) -> np.ndarray:
    """The bitmap of `words` (lang, phrase)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column(0), "phrase": batch.column(1)})
            for lang, group in rows.groupby("lang"):
                slots = _slots(_marks(_hashes(pa.array(group["phrase"])), 1, lang), n_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots // 8), pa.array(1 << slots % 8)], names=["at", "bits"]
                )

    bits = words.select("lang", "phrase").mapInArrow(run, "at bigint, bits bigint")
    bits = bits.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(n_bits // 8, np.uint8)
    bitmap[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return bitmap


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: those of small numbers are zero and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _ranges(marks: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    """Distinct hashes, as gaps in ascending order, and their counts, in one row per range."""
    marks, counts = np.unique(marks, return_counts=True)
    cuts = np.searchsorted(_slots(marks, n_ranges), np.arange(n_ranges + 1))
    rows = [
        (i, _packed(np.diff(marks[low:high], prepend=np.uint32(0))), _packed(counts[low:high]))
        for i, (low, high) in enumerate(pairwise(cuts)) if low < high
    ]
    number, gaps, counts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(number, pa.int32()), pa.array(gaps, pa.binary()), pa.array(counts, pa.binary())],
        names=["range", "gaps", "counts"],
    )


def phrase_bitmap(
    texts: DataFrame, size: int, shorter: np.ndarray, min_count: int, n_bits: int = BITMAP_BITS
) -> np.ndarray:
    """The bitmap of phrases of `size` words that occur `min_count` times or more in a language.

    `shorter` is the bitmap of those that are one word shorter."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)
    n_ranges = min(RANGES, n_bits // 8)
    width = n_bits // n_ranges

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for lang, chunk in _chunks(batch):
                numbers, dictionary = _words(chunk)
                hashes = _hashes(dictionary)[numbers]
                chosen = _inside(numbers, size)
                frequent = _frequent(shared.value, _marks(hashes, size - 1, lang))
                chosen &= frequent[: len(chosen)] & frequent[1 : len(chosen) + 1]
                held.append(_marks(hashes, size, lang)[chosen])
                n += len(held[-1])
                if n >= COUNTED_TOGETHER:
                    yield _ranges(np.concatenate(held), n_ranges)
                    held, n = [], 0
        if n:
            yield _ranges(np.concatenate(held), n_ranges)

    def add_up(rows: pa.Table) -> pa.Table:
        marks = np.concatenate([np.cumsum(_unpacked(g), dtype=np.uint32) for g in rows["gaps"].to_pylist()])
        counts = np.concatenate([_unpacked(c) for c in rows["counts"].to_pylist()])
        order = np.argsort(marks, kind="stable")
        marks = marks[order]
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
        frequent = marks[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= min_count]
        bits = np.zeros(width, np.uint8)
        bits[_slots(frequent, n_bits) % width] = 1
        piece = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"range": rows["range"][:1], "piece": pa.array([piece], pa.binary())})

    ranges = texts.mapInArrow(count, "range int, gaps binary, counts binary").groupBy("range")
    bitmap = np.zeros(n_bits // 8, np.uint8)
    # The pieces make up one bitmap of fixed size.
    for row in ranges.applyInArrow(add_up, "range int, piece binary").collect():
        at = row["range"] * width // 8
        bitmap[at : at + width // 8] = np.frombuffer(row["piece"], np.uint8)
    return bitmap


def _scored(candidates: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with the cut that scores lowest, and with the counts of its two parts."""
    cuts = candidates.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, count in (("first", "l"), ("rest", "r")):
        counts = known.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
        cuts = cuts.join(counts, ["lang", part])
    # Products can pass 64 bits; whole decimals keep them exact.
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in ("f", "total", "l", "r"))
    cuts = cuts.join(F.broadcast(totals), "lang").withColumns({"above": a * n, "below": l * r})
    score = F.expr("(above * 1000BD) div below")
    return cuts.groupBy("lang", "phrase", F.col("f").alias("a"), F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    top: int = TOP,
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """The `top` phrases of each language by score.

    Texts are split into pieces at `.,;:!?` and line ends, and pieces into words at spaces and
    tabs; A-Z count as a-z. Candidates are phrases of 2 to `longest` words with at least
    `min_count` occurrences that no longer candidate contains equally often. Where a phrase of
    frequency a is cut into parts of frequencies l and r, among n words in all, it scores
    floor(1000 a n / (l r)); its lowest-scoring cut counts, the earliest of equal ones.

    Columns: lang, rank, phrase, a, l, r, n, score. Ties go to the more frequent phrase, then to
    the first in byte order. Documents without a language form one of their own, `und`. Null and
    empty texts have no words; a repeated row counts each time. Other columns are not read.
    """
    texts = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.col(text).alias("text"),
    )
    words = materialize(phrase_counts(texts, {1: None}).drop("size"), "phrase_words")
    # One row per language.
    totals = words.groupBy("lang").agg(F.sum("f").alias("total"))
    frequent_words = words.filter(F.col("f") >= min_count)
    bitmaps = {1: word_bitmap(frequent_words, bitmap_bits)}
    for size in range(2, longest + 1):
        bitmaps[size] = phrase_bitmap(texts, size, bitmaps[size - 1], min_count, bitmap_bits)
    del bitmaps[1]
    candidates = materialize(phrase_counts(texts, bitmaps).filter(F.col("f") >= min_count), "phrases")
    known = frequent_words.union(candidates.select("lang", "phrase", "f"))
    # A longer phrase as frequent as a candidate implies one that is longer by one word.
    prefix = F.expr("substring_index(phrase, ' ', size - 1)")
    suffix = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = candidates.filter("size > 2").select(
        "lang", F.explode(F.array(prefix, suffix)).alias("phrase"), "f"
    ).groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    alone = candidates.join(around, ["lang", "phrase", "f"], "left_anti")
    places = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = _scored(alone, known, totals).withColumn("rank", F.row_number().over(places))
    return ranked.filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of the documents table."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
