"""Count the tokens of texts under a unigram vocabulary without tokenizing every word.

Equal words have equal counts, and words that begin alike share the work for what they have in
common: the distinct words of a block of texts form a trie, and the best segmentation up to each
of its nodes is found once, for all nodes of one depth together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word starts with this mark.
WORD_MARK = "▁".encode()
#: Longer words share little with others and are segmented one by one.
SHARED_BYTES = 256
BLOCK_BYTES = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Vocabulary entries by hash, with their log probabilities; `seen` tells by a hash's top
    bits whether a lookup can succeed. A byte that no entry covers costs `unknown`."""

    hashes: np.ndarray
    scores: np.ndarray
    seen: np.ndarray
    longest: int
    unknown: float


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> dict[bytes, float]:
    """Pieces of a sentencepiece model. Their log probability follows Zipf's law by rank."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    skipped = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
    ids = [i for i in range(processor.get_piece_size()) if not skipped(i)]
    return {processor.id_to_piece(i).encode(): -float(np.log(r + 2)) for r, i in enumerate(ids)}


def _top(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _BASE) >> np.uint64(43)).astype(np.int64)


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    scores = vocabulary(model)
    hashes = []
    for piece in scores:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        hashes.append(value)
    hashes = np.array(hashes, dtype=np.uint64)
    order = np.argsort(hashes)
    seen = np.zeros(1 << 21, dtype=bool)
    seen[_top(hashes)] = True
    values = np.array(list(scores.values()))
    return Pieces(hashes[order], values[order], seen, max(map(len, scores)), 2 * values.min())


def word_token_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Tokens in the most probable segmentation of each distinct word; of equally probable ones
    that with the fewest tokens."""
    sizes = np.array([len(w) for w in words])
    text = np.frombuffer(b"".join(words), dtype=np.uint8)
    start = np.cumsum(sizes) - sizes
    counts = np.zeros(len(words), dtype=np.int64)
    active, node = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    powers = np.cumprod(np.append(np.uint64(1), np.full(pieces.longest, _BASE)), dtype=np.uint64)
    # One entry per depth, of the last `longest` depths: parents, hashes, scores and counts.
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    for depth in range(int(sizes.max(initial=0))):
        longer = sizes[active] > depth
        active, node = active[longer], node[longer]
        children, node = np.unique(node * 256 + text[start[active] + depth], return_inverse=True)
        parent = children >> 8
        value = levels[-1][1][parent] * _BASE + (children & 255).astype(np.uint64) + np.uint64(1)
        score, count = np.full(len(children), -np.inf), np.zeros(len(children), np.int64)
        ancestor = parent
        for back in range(1, min(depth + 1, pieces.longest) + 1):
            above = levels[-back]
            ending = value - above[1][ancestor] * powers[back]
            gain = np.full(len(children), pieces.unknown if back == 1 else -np.inf)
            maybe = np.flatnonzero(pieces.seen[_top(ending)])
            at = np.searchsorted(pieces.hashes, ending[maybe])
            at = np.minimum(at, len(pieces.hashes) - 1)
            known = pieces.hashes[at] == ending[maybe]
            gain[maybe[known]] = pieces.scores[at[known]]
            total, tokens = above[2][ancestor] + gain, above[3][ancestor] + 1
            better = (total > score) | ((total == score) & (tokens < count))
            score, count = np.where(better, total, score), np.where(better, tokens, count)
            ancestor = above[0][ancestor]
        levels = [*levels[-pieces.longest :], (parent, value, score, count)]
        ends = sizes[active] == depth + 1
        counts[active[ends]] = count[node[ends]]
    return counts


def long_word_tokens(word: bytes, pieces: Pieces) -> int:
    """As `word_token_counts`, for one word of any length."""
    text = np.frombuffer(word, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(len(text), dtype=np.uint64)
    ends, sizes, gains = [], [], []
    for size in range(1, min(pieces.longest, len(text)) + 1):
        hashes = hashes[: len(text) - size + 1] * _BASE + text[size - 1 :]
        maybe = np.flatnonzero(pieces.seen[_top(hashes)])
        at = np.minimum(np.searchsorted(pieces.hashes, hashes[maybe]), len(pieces.hashes) - 1)
        known = pieces.hashes[at] == hashes[maybe]
        gain = pieces.scores[at[known]]
        start = maybe[known]
        if size == 1:
            every = np.full(len(text), pieces.unknown)
            every[start] = gain
            start, gain = np.arange(len(text)), every
        ends.append(start + size)
        sizes.append(np.full(len(start), size))
        gains.append(gain)
    ends, sizes, gains = map(np.concatenate, (ends, sizes, gains))
    order = np.argsort(ends, kind="stable")
    score, count = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
    for end, size, gain in zip(*(x[order].tolist() for x in (ends, sizes, gains)), strict=True):
        total, tokens = score[end - size] + gain, count[end - size] + 1
        if total > score[end] or (total == score[end] and tokens < count[end]):
            score[end], count[end] = total, tokens
    return count[-1]


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs without ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def token_counts(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of every whole text: one row (doc_id, n_words, n_tokens) per row of `docs`.

    `model_file` is a sentencepiece model, read by the driver. Null and empty texts have no
    words. Other columns are not read. Each task works on its own texts, so nothing is shuffled.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        index: dict[bytes, int] = {}
        which = np.array([index.setdefault(w, len(index)) for words in texts for w in words], int)
        pieces, words = _pieces(model.value), [WORD_MARK + w for w in index]
        short = np.array([len(w) <= SHARED_BYTES for w in words], dtype=bool)
        counts = np.zeros(len(words), dtype=np.int64)
        counts[short] = word_token_counts([w for w in words if len(w) <= SHARED_BYTES], pieces)
        counts[~short] = [long_word_tokens(w, pieces) for w in words if len(w) > SHARED_BYTES]
        sizes = np.array([len(words) for words in texts])
        text_of = np.repeat(np.arange(len(texts)), sizes)
        return sizes, np.bincount(text_of, counts[which], len(texts)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, done = [], 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for value in batch.column(1):
                value = value.as_py()
                held.append(split_words(value))
                size += len(value or "")
                if size > BLOCK_BYTES:
                    done.append(count(held))
                    held, size = [], 0
            if held:
                done.append(count(held))
            words, tokens = (pa.array(np.concatenate(c), pa.int64()) for c in zip(*done, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), words, tokens], names=["doc_id", "n_words", "n_tokens"]
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])
    return rows.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents with the piece vocabulary in the folder $TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"), model_file)
