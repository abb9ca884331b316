"""Pack tokenized documents into training sequences of a fixed length.

Pieces are spread over partitions and packed there by best fit, longest first. For each
partition a dual-feasible-function bound tells how few sequences any packing could use. Where
the packing needs more, the pieces of all sequences with free room are dealt out anew among
such partitions and packed again.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.sources.storage import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Pieces packed together by one task; more pieces make more partitions.
PARTITION_PIECES = 20_000
#: Times that partitions above their bound exchange pieces.
EXCHANGES = 3

SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


#: A run of white space is one token candidate, but the last character goes with a word after it. The
#: splitting pattern looks ahead from every place of a run, which very long ones do not survive, so
#: runs of this length and more are taken out before.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}+")

#: Tokens outside the rank file; where a text contains their names, they stand for themselves.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file's content."""
    pairs = (line.split() for line in ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text with white-space runs of any length."""
    parts, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts)


def _cut(tokens: int, limit: int) -> list[int]:
    """Start of each piece; only the first may be shorter than the limit."""
    return [0, *range(tokens % limit or limit, tokens, limit)]


def tokenized_pieces(
    docs: DataFrame, ranks_file: str, doc_id: str, text: str, limit: int, keep_ids: bool
) -> DataFrame:
    """Documents as token ids, each closed by END_OF_TEXT and cut to at most `limit` tokens."""
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                tokens = token_ids(tokenizer, value.as_py() or "")
                tokens = np.append(tokens, END_OF_TEXT).astype("<u4")
                starts = _cut(len(tokens), limit)
                for k, cut in enumerate(np.split(tokens, starts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(starts[k])
                    length.append(len(cut))
                    crc.append(zlib.crc32(cut.tobytes()))
                    if keep_ids:
                        ids.append(cut.astype(np.int32))
            columns = [
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (start, length, crc)),
            ]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []),
    ])
    return rows.mapInArrow(run, schema)


def fewest_sequences(lengths: np.ndarray, limit: int) -> int:
    """A number of sequences that no packing of these lengths can undercut.

    Each dual feasible function maps lengths to weights of which no sequence can hold more
    than one limit's worth, so the sum of weights bounds the number of sequences. Used are
    the functions that, for some e, drop lengths under e and round those over limit - e up.
    """
    counts = np.bincount(lengths, minlength=limit + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(limit + 1))
    e = np.arange(limit // 2 + 1)
    over = number[limit] - number[limit - e]
    middle = total[limit - e] - np.where(e > 0, total[e - 1], 0)
    return int((over + -(-middle // limit)).max())


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest sequence that
    has room for it."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    open_rooms = n = 0  # bit r is set if a sequence has room for exactly r more tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, chosen, n = limit, n, n + 1
        sequence[i], offset[i] = chosen, limit - room
        if room > length:
            by_room[room - length].append(chosen)
            open_rooms |= 1 << (room - length)
    return sequence, offset


def _pack(pieces: DataFrame, parts: int, salt: int, limit: int) -> DataFrame:
    """Pack each of `parts` partitions; `spare` marks pieces that may be dealt out again."""
    place = ["sequence", "offset", "excess", "spare"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit(lengths, limit)
        filled = np.bincount(sequence, weights=lengths)
        excess = len(filled) - fewest_sequences(lengths, limit)
        part = int(rows["part"].iloc[0])
        return rows.drop(columns="part").assign(
            sequence=(((salt << 24) + part) << 32) + sequence, offset=offset, excess=excess,
            spare=(excess > 0) & (filled[sequence] < limit),
        )

    pieces = pieces.drop(*place).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(salt)), F.lit(parts))
    )
    schema = T.StructType([
        *pieces.drop("part").schema, T.StructField("sequence", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("excess", T.LongType()),
        T.StructField("spare", T.BooleanType()),
    ])
    return pieces.groupBy("part").applyInPandas(run, schema)


def _sequences(pieces: DataFrame) -> int:
    return pieces.filter("offset = 0").count()


def packed_sequences(
    docs: DataFrame,
    ranks_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into as few sequences of at most `limit` tokens as best fit finds.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), sequence_id (unique, not
    dense), offset (its place there, gapless from 0) and, with `keep_ids`, the token ids. A
    document is cut only if longer than `limit`; then all pieces but the first are full. A
    null or empty text is the end-of-text token alone. Repeated rows are packed repeatedly.
    Other columns of `docs` are not read; an empty table gives no rows.

    `ranks_file` is a byte-level vocabulary in tiktoken's format, read by the driver.
    """
    pieces = tokenized_pieces(docs, ranks_file, doc_id, text, limit, keep_ids)
    pieces = materialize(pieces, "pieces")
    whole = pieces.filter(F.col("length") == limit)
    rest = pieces.filter(F.col("length") < limit)
    parts = lambda n: max(1, -(-n // partition_pieces))
    packed = materialize(_pack(rest, parts(rest.count()), 0, limit), "packed")
    done = []
    for salt in range(1, EXCHANGES + 1):
        spare = packed.filter("spare")
        n = spare.count()
        if not n:
            break
        again = materialize(_pack(spare, parts(n), salt, limit), "packed")
        if _sequences(again) >= _sequences(spare):
            break
        done.append(packed.filter("not spare"))
        packed = again
    for other in done:
        packed = packed.union(other)
    alone = F.monotonically_increasing_id() + F.lit(1 << 62)
    packed = packed.drop("excess", "spare").union(
        whole.withColumns({"sequence": alone, "offset": F.lit(0).cast("long")})
    )
    ids = ["ids"] if keep_ids else []
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.col("sequence").alias("sequence_id"), "offset", *ids,
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed with the byte-level vocabulary in the folder $TOKENIZER_DIR."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks_file)
