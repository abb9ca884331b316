"""Identify the language of a text by parsing it with samples of each language.

A text is cut greedily into phrases, each the longest run of letters that also occurs in a
language's sample. The better a sample fits, the fewer phrases are needed; their number, times
the bits that point out a phrase in the sample, estimates the cross entropy of the text. The
runs are found with a suffix automaton of the sample, which accepts exactly its substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The sample of a language: whole texts of so many documents at most, and of so many characters
#: together. Texts up to SAMPLE_TEXT characters are drawn before longer ones.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 40_000
SAMPLE_TEXT = 2_000
#: Texts are parsed in stretches of this many bytes, all stretches of a block side by side.
STRETCH = 1024
BLOCK_BYTES = 1 << 20
UNDETERMINED = "und"


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that is kept from learning, chosen by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_samples(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    chars: int = SAMPLE_CHARS,
) -> dict[str, str]:
    """A bounded sample of each language's text: whole texts of random documents, at most
    `documents` of them with `chars` characters together, joined by line breaks. A language has
    at least one text, whatever its length: if all are long, the shortest. Rows without a label
    or a letter are left out."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(doc_id, F.lit(1)).alias("draw"),
        F.length(text).alias("size"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"),
    )
    order = [F.greatest("size", F.lit(SAMPLE_TEXT)), "draw", "hash"]
    by_draw = Window.partitionBy("lang").orderBy(*order)
    drawn = rows.withColumn("n", F.row_number().over(by_draw)).filter(F.col("n") <= documents)
    upto = F.sum("size").over(Window.partitionBy("lang").orderBy("n"))
    drawn = drawn.withColumn("upto", upto).filter((F.col("n") == 1) | (F.col("upto") <= chars))
    texts = labelled.select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(lang).alias("lang"),
        F.col(text).alias("text"),
    )
    # At most `documents` rows for each language, so they can go to every task.
    chosen = texts.join(F.broadcast(drawn.select("id", "hash", "lang", "n")), ["id", "hash", "lang"])
    samples: dict[str, list[str]] = {}
    for row in chosen.dropDuplicates(["lang", "n"]).orderBy("lang", "n").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {language: "\n".join(found) for language, found in samples.items()}


def _symbols(text: bytes) -> np.ndarray:
    """Letters as lower-case bytes, bytes of non-ASCII characters as they are, the rest as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:65] = table[91:97] = table[123:128] = 0
    return table[np.frombuffer(text, dtype=np.uint8)]


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton: state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = step[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and step[state].get(symbol) == target:
                    step[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return step


@lru_cache(maxsize=64)
def _parser(sample: str) -> tuple[np.ndarray, np.ndarray, int, float]:
    """The automaton as a table for parsing many texts in step.

    An entry is twice the position of the next state's row, plus 1 if a phrase ended before
    this symbol. The last two columns stand for symbols that the sample lacks and for the end
    of a text, which changes nothing.
    """
    symbols = _symbols(sample.encode())
    known = np.unique(symbols)
    code = np.full(256, len(known), dtype=np.uint8)
    code[known] = np.arange(len(known))
    step = _automaton(code[symbols].tolist())
    width = len(known) + 2
    restart = np.ones(width, dtype=np.int32)
    for symbol, target in step[0].items():
        restart[symbol] = 2 * target * width + 1
    table = np.tile(restart, (len(step), 1))
    for state, out in enumerate(step):
        for symbol, target in out.items():
            table[state, symbol] = 2 * target * width
    table[:, -1] = 2 * width * np.arange(len(step))
    return table.ravel(), code, width - 1, float(np.log2(len(symbols)))


def phrase_bits(texts: list[bytes], sample: str, stretch: int = STRETCH) -> np.ndarray:
    """Bits needed to describe each text by phrases of the sample.

    Stretches are first parsed as if a phrase began with each. Then the phrase that is open at
    the end of one is followed into the next, up to the place from which both parses agree.
    """
    table, code, end, bits = _parser(sample)
    sizes = np.array([len(t) for t in texts])
    stretches = -(-sizes // stretch)
    symbols = code[_symbols(b"".join(texts))]
    text = np.repeat(np.arange(len(texts)), stretches)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = (np.cumsum(sizes) - sizes)[text] + rank * stretch
    left = np.minimum(sizes[text] - rank * stretch, stretch)
    state, phrases = np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)
    padded = np.append(symbols, np.full(stretch, end, dtype=np.uint8))
    parsed = np.zeros((int(left.max(initial=0)), len(text)), np.int32)
    for k in range(len(parsed)):
        now = np.where(k < left, padded[start + k], end)
        parsed[k] = table[state + now]
        phrases += parsed[k] & 1
        state = parsed[k] >> 1
    for i in np.flatnonzero(rank).tolist():
        begin, follow, change = int(start[i]), int(state[i - 1]), 0
        for k in range(int(left[i])):
            entry, before = int(table[follow + int(symbols[begin + k])]), int(parsed[k, i])
            change += (entry & 1) - (before & 1)
            follow = entry >> 1
            if follow == before >> 1:
                break
        else:
            state[i] = follow
        phrases[i] += change
    phrases += (state > 0) & (rank == stretches[text] - 1)
    return bits * np.bincount(text, weights=phrases, minlength=len(texts))


def identify_languages(
    docs: DataFrame, samples: dict[str, str], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The language whose sample describes each whole text in the fewest bits.

    One row per row of `docs`: doc_id, lang_pred and score, the share of bits saved against
    the runner-up (0 to 1; 1 if there is no other language). A text that is null or has no
    letter is undetermined (`und`, score 0), and so is every text if there is no sample. Of
    languages that tie, the first in alphabetical order wins. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def blocks(texts: list[str]) -> Iterator[list[bytes]]:
        held, size = [], 0
        for value in texts:
            held.append(value.encode("utf-8", "surrogatepass"))
            size += len(held[-1])
            if size > BLOCK_BYTES:
                yield held
                held, size = [], 0
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(shared.value)
        for batch in batches:
            lettered = np.array(batch.column(2).to_pylist(), dtype=bool)
            language = np.full(len(lettered), UNDETERMINED, dtype=object)
            score = np.zeros(len(lettered))
            if names and lettered.any():
                texts = batch.column(1).filter(pa.array(lettered)).to_pylist()
                bits = np.concatenate([
                    np.stack([phrase_bits(block, shared.value[n]) for n in names], axis=1)
                    for block in blocks(texts)
                ])
                language[lettered] = np.array(names, dtype=object)[bits.argmin(axis=1)]
                ordered = np.sort(bits, axis=1)
                score[lettered] = 1.0
                if len(names) > 1:
                    score[lettered] = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(language, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])
    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
