"""Find benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words. A document contains a window
only if it contains every shingle (short word run) of that window, so looking up the one
shingle that is rarest in the whole corpus is enough to find every candidate place. Each
candidate is then held against length and position bounds and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.words import NON_ALPHANUMERIC, mix, shingles, word_blocks
from snaprank.sources.storage import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Benchmark text is searched for in portions of about this many characters, which bounds
#: what each task holds; a larger benchmark takes more passes over the documents.
PORTION_CHARS = 2_000_000

_FOUND = T.StructType(
    [
        T.StructField("spans", T.ArrayType(T.StructType(
            [T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class Windows(NamedTuple):
    """Distinct windows of a portion of the benchmark; window w belongs to the items
    items[owner[owned[w]:owned[w + 1]]]."""

    words: np.ndarray  # one row per window, padded with zeros
    length: np.ndarray
    owned: np.ndarray
    owner: np.ndarray
    items: list[str]


class Prefixes(NamedTuple):
    """Necessary shingles of one size, sorted by hash, with the window each stands for and
    its offset there. `seen` tells by a hash's top bits whether a lookup can succeed."""

    size: int
    hashes: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    seen: np.ndarray


def _top(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _seen(hashes: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << 20, dtype=bool)
    seen[_top(hashes)] = True
    return seen


def _windows(items: list[tuple[str, str | None]], window: int) -> Windows:
    rows, lengths, owners = [], [], []
    for block in word_blocks((text for _, text in items), NON_ALPHANUMERIC):
        for i in range(block.start, block.stop):
            words = block.words[slice(*block.first[i - block.start : i - block.start + 2])]
            length = min(len(words), window)
            if length:
                cut = np.lib.stride_tricks.sliding_window_view(words, length)
                rows.append(np.pad(cut, ((0, 0), (0, window - length))))
                lengths.append(np.full(len(cut), length))
                owners.append(np.full(len(cut), i))
    if not rows:
        none = np.zeros(0, dtype=np.int64)
        return Windows(np.zeros((0, window), np.uint64), none, np.zeros(1, np.int64), none, [])
    words = np.concatenate(rows)
    keys = mix((words * (mix(np.arange(1, window + 1)) | np.uint64(1))).sum(axis=1))
    _, example, where, copies = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    return Windows(
        words[example],
        np.concatenate(lengths)[example],
        np.concatenate([[0], np.cumsum(copies)]),
        np.concatenate(owners)[np.argsort(where, kind="stable")],
        [item for item, _ in items],
    )


def _window_shingles(windows: Windows, size: int, of: np.ndarray) -> np.ndarray:
    """Shingle hashes of the windows `of` (all of one length), one row per window."""
    length = int(windows.length[of[0]])
    flat = windows.words[of, :length].ravel()
    at = np.arange(len(of))[:, None] * length + np.arange(length - size + 1)
    return shingles(flat, size)[at]


def _by_length(windows: Windows, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    for length in np.unique(windows.length):
        yield min(int(length), shingle), np.flatnonzero(windows.length == length)


def _corpus_counts(
    docs: DataFrame, text: str, wanted: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """How often each wanted shingle occurs in all documents, per shingle size."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({s: (h, _seen(h)) for s, h in wanted.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {s: np.zeros(len(h), np.int64) for s, (h, _) in shared.value.items()}
        for batch in batches:
            for block in word_blocks(batch.column(0).to_pylist(), NON_ALPHANUMERIC):
                for size, (hashes, seen) in shared.value.items():
                    found = shingles(block.words, size)
                    found = found[seen[_top(found)]]
                    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    at = at[hashes[at] == found]
                    totals[size] += np.bincount(at, minlength=len(hashes))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), size)), pa.array(at), pa.array(total[at])],
                names=["size", "at", "n"],
            )

    counts = {size: np.zeros(len(h), np.int64) for size, h in wanted.items()}
    parts = docs.select(F.col(text)).mapInArrow(count, "size long, at long, n long")
    for row in parts.groupBy("size", "at").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["size"]][row["at"]] = row["n"]
    return counts


def _prefixes(docs: DataFrame, text: str, windows: Windows, shingle: int) -> list[Prefixes]:
    """For every window its rarest shingle in the corpus."""
    groups = [(s, of, _window_shingles(windows, s, of)) for s, of in _by_length(windows, shingle)]
    wanted = {
        size: np.unique(np.concatenate([h.ravel() for s, _, h in groups if s == size]))
        for size in {s for s, _, _ in groups}
    }
    counts = _corpus_counts(docs, text, wanted)
    out = []
    for size, hashes in wanted.items():
        chosen, window, offset = [], [], []
        for s, of, found in groups:
            if s == size:
                rarest = counts[size][np.searchsorted(hashes, found)].argmin(axis=1)
                chosen.append(found[np.arange(len(of)), rarest])
                window.append(of)
                offset.append(rarest)
        chosen = np.concatenate(chosen)
        order = np.argsort(chosen, kind="stable")
        out.append(Prefixes(
            size, chosen[order], np.concatenate(window)[order], np.concatenate(offset)[order],
            _seen(chosen),
        ))
    return out


def _occurrences(
    words: np.ndarray, first: np.ndarray, windows: Windows, prefixes: list[Prefixes]
) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and window numbers of all windows that occur inside one text."""
    starts, which = [], []
    doc_end = np.repeat(first[1:], np.diff(first))
    doc_start = np.repeat(first[:-1], np.diff(first))
    for p in prefixes:
        found = shingles(words, p.size)
        at = np.flatnonzero(p.seen[_top(found)])
        low = np.searchsorted(p.hashes, found[at], "left")
        n = np.searchsorted(p.hashes, found[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pick = np.repeat(low, n) + rank
        at, window = np.repeat(at, n), p.window[pick]
        start = at - p.offset[pick]
        fits = (start >= doc_start[at]) & (start + windows.length[window] <= doc_end[at])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), dtype=bool)
        for k in range(windows.words.shape[1]):
            here = words[np.minimum(start + k, len(words) - 1)]
            same &= (here == windows.words[window, k]) | (k >= windows.length[window])
        starts.append(start[same])
        which.append(window[same])
    return np.concatenate(starts), np.concatenate(which)


def _search(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's matched word spans and items to what earlier portions found."""
    windows, prefixes = shared.value
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        total, found = [], columns["found"].to_pylist()
        for block in word_blocks(columns["text"].to_pylist(), NON_ALPHANUMERIC):
            total.append(np.diff(block.first))
            if not prefixes:
                continue
            start, window = _occurrences(block.words, block.first, windows, prefixes)
            doc = np.searchsorted(block.first, start, "right") - 1
            for i in np.unique(doc):
                low, size = block.first[i], block.first[i + 1] - block.first[i]
                mine = doc == i
                edges = np.zeros(size + 1, dtype=np.int64)
                np.add.at(edges, start[mine] - low, 1)
                np.add.at(edges, start[mine] + windows.length[window[mine]] - low, -1)
                covered = (np.cumsum(edges) > 0).astype(np.int8)
                at = np.flatnonzero(np.diff(covered, prepend=0)).tolist()
                owners = {
                    windows.items[k]
                    for w in np.unique(window[mine])
                    for k in windows.owner[windows.owned[w] : windows.owned[w + 1]]
                }
                known = found[block.start + i]
                found[block.start + i] = {
                    "spans": known["spans"]
                    + [{"start": a, "end": b} for a, b in zip(at[0::2], at[1::2], strict=True)],
                    "items": sorted({*known["items"], *owners}),
                }
        columns["n_words"] = pa.array(np.concatenate(total) if total else [], pa.int64())
        columns["found"] = pa.array(found, columns["found"].type)
        yield pa.RecordBatch.from_pydict(columns)


def _portions(items: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    held, size = [], 0
    for item, text in items.toLocalIterator():
        if held and size + len(text or "") > limit:
            yield held
            held, size = [], 0
        held.append((item, text))
        size += len(text or "")
    yield held


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    one_in: int = 20,
    portion_chars: int = PORTION_CHARS,
) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    One row per row of `docs`: doc_id, n_words, n_hit (words inside any occurrence of an
    item's window), n_items (items with occurring windows), items_sha256 (of their ids, sorted
    as strings, comma-joined), contaminated (at least one word in `one_in` is hit) and items. An item shorter than `window` words is one window; one without words
    occurs nowhere. A null or empty text has no words and is clean. Repeated rows give equal
    rows; other columns of `docs` are not read. An empty benchmark leaves all clean.
    """
    found = F.struct(
        F.array().cast(_FOUND["spans"].dataType).alias("spans"),
        F.array().cast(_FOUND["items"].dataType).alias("items"),
    )
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        found.alias("found"), F.lit(0).cast("long").alias("n_words"),
    )
    schema = T.StructType(
        [rows.schema["doc_id"], rows.schema["text"], T.StructField("found", _FOUND),
         T.StructField("n_words", T.LongType())]
    )
    named = benchmark.select(F.col(item_id).cast("string"), F.col(item_text))
    for number, portion in enumerate(_portions(named, portion_chars)):
        if number:  # the previous pass ends here, so its windows are no longer held
            rows = materialize(rows, "benchmark_overlap")
        windows = _windows(portion, window)
        prefixes = _prefixes(docs, text, windows, shingle) if len(windows.length) else []
        shared = docs.sparkSession.sparkContext.broadcast((windows, prefixes))
        rows = rows.mapInArrow(lambda batches, shared=shared: _search(shared, batches), schema)
    # Spans of one portion are disjoint; those of different portions may overlap.
    covered = F.aggregate(
        F.array_sort("found.spans"),
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["end"]).alias("upto"),
            (done["n"] + F.greatest(
                F.lit(0).cast("long"), span["end"] - F.greatest(done["upto"], span["start"])
            )).alias("n"),
        ),
    )["n"]
    items = F.col("found.items")
    return rows.select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias(
            "contaminated"
        ),
        "items",
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, with the verdict per document."""
    return benchmark_overlap(
        spark.read.parquet(f"{base_dir}/documents.parquet"),
        spark.read.parquet(f"{base_dir}/benchmark.parquet"),
    )
