"""Group documents whose sets of word shingles are nearly equal.

Every document is reduced to a SetSketch: registers that hold, on an exponential scale, the
smallest of many hash values of its shingles. Documents that agree on a band of registers
are candidates, a likelihood estimate from all registers drops those that are clearly
dissimilar, and every remaining link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.llm.components import connected_components
from snaprank.llm.words import SPACES, Block, mix, shingles, word_blocks
from snaprank.sources.storage import materialize

SHINGLE_WORDS = 5
#: Similarity in hundredths: intersection over union of the shingle sets.
SIMILARITY = 80

#: 24 bands of 4 registers miss a pair of similarity 0.8 once in 300,000, one of 0.85 once
#: in 50 million.
BANDS = 24
REGISTERS = 4 * BANDS
#: Register k stands for minima between BASE**-k and BASE**(1-k), counted from 1/RATE.
BASE = 1.001
RATE = 20.0
#: A pair is dropped unseen if its registers are exp(MARGIN) times likelier at another
#: similarity than at the threshold (about five standard deviations).
MARGIN = 12.5
#: A task compares members of one bucket in blocks of about this many shingles.
BUCKET_BLOCK = 500_000


def _shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; all words as one shingle if there are fewer."""
    every = shingles(block.words, size)
    out = []
    for low, high in zip(block.first[:-1], block.first[1:], strict=True):
        if high - low >= size:
            out.append(np.unique(every[low : high - size + 1]))
        else:
            out.append(shingles(block.words[low:high], max(1, int(high - low))))
    return out


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of REGISTERS values per (non-empty) set."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    salts = mix(np.arange(1, 2 * REGISTERS + 1))
    for r in range(REGISTERS):
        hashed = (every ^ salts[2 * r]) * (salts[2 * r + 1] | np.uint64(1))
        low[:, r] = np.minimum.reduceat(hashed, starts)
    uniform = (low.astype(np.float64) + 1) / 2.0**64
    smallest = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total, bands = [], [], []
            for block in word_blocks(batch.column(1).to_pylist(), SPACES):
                sets = _shingle_sets(block, size)
                filled = [i for i, s in enumerate(sets) if len(s)]
                rows = np.zeros((len(sets), BANDS), dtype=np.int64)
                if filled:
                    rows[filled] = _registers([sets[i] for i in filled]).view(np.int64)
                bands.append(rows)
                n += map(len, sets)
                total += (int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets)
            bands = np.concatenate(bands) if bands else np.zeros((0, BANDS), np.int64)
            offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(total, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
                names=["id", "n", "content", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1).to_pylist(), SPACES):
                sets = _shingle_sets(block, size)
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.start, block.stop - block.start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    names=["id", "shingles"],
                )

    return run


def plausible(
    a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float
) -> np.ndarray:
    """Whether each pair of sketches may belong to sets of at least this similarity.

    The numbers of registers that are larger on one side, on the other, or equal have a
    joint distribution that depends on the similarity and the two known set sizes only.
    """
    more = (a > b).sum(axis=1)[:, None]
    less = (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    share = (n_a / (n_a + n_b))[:, None]
    highest = np.minimum(share / (1 - share), (1 - share) / share)
    steps = np.linspace(0, 1, 41)[None, :] * highest
    steps = np.concatenate([np.minimum(similarity, highest), steps], axis=1)

    def differ(x: np.ndarray) -> np.ndarray:
        x = np.clip(x, 1e-9, 1 - 1e-9)
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    above, below = differ(share - (1 - share) * steps), differ(1 - share - share * steps)
    equal = np.clip(1 - above - below, 1e-9, 1)
    fit = more * np.log(above) + less * np.log(below) + same * np.log(equal)
    best = fit.argmax(axis=1)
    reached = np.take_along_axis(steps, best[:, None], axis=1)[:, 0] >= similarity
    return reached | (fit[:, 0] >= fit.max(axis=1) - MARGIN)


def _bucket_links(percent: int):
    """Find links between members of a bucket that are in different groups so far, one for
    each probing member and other group. Rows arrive sorted by bucket and block; `probe`
    marks the members to be compared with the rest."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        probe = rows["probe"].to_numpy()
        left, right = np.flatnonzero(probe), np.flatnonzero(~probe)
        ids, group, n, sets = (rows[c].to_numpy() for c in ("id", "component", "n", "shingles"))
        bands = np.stack(rows["bands"].to_numpy())
        registers = bands.view(np.uint16)
        band = int(rows["band"].iloc[0])
        found = []
        for i in left:
            j = right[group[right] != group[i]]
            j = j[100 * np.minimum(n[j], n[i]) >= percent * np.maximum(n[j], n[i])]
            # A pair that shares an earlier bucket is compared there.
            j = j[~(bands[j, :band] == bands[i, :band]).any(axis=1)]
            if len(j):
                of = np.full(len(j), i)
                j = j[plausible(registers[of], registers[j], n[of], n[j], percent / 100)]
            if len(j):
                own, every = sets[i].view(np.uint64), np.concatenate(sets[j]).view(np.uint64)
                at = np.minimum(np.searchsorted(own, every), len(own) - 1)
                starts = np.cumsum([0, *map(len, sets[j][:-1])])
                common = np.add.reduceat((own[at] == every).astype(np.int64), starts)
                j = j[100 * common >= percent * (n[i] + n[j] - common)]
                j = j[np.unique(group[j], return_index=True)[1]]
                found += [(i, k) for k in j]
        pairs = np.array(found, dtype=int).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in frames:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            keys = rows[["band", "key", "i", "j"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges = [0, *cuts.tolist()]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                yield compare(rows.iloc[low:high])
            held = rows.iloc[edges[-1] :]
        if held is not None and len(held):
            yield compare(held)

    return run


def _full_sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents in `ids`, once each: (id, shingles)."""
    schema = T.StructType(
        [docs.schema["id"], T.StructField("shingles", T.ArrayType(T.LongType()))]
    )
    sets = docs.join(ids, "id", "left_semi").select("id", "text").mapInArrow(
        _full_sets(size), schema
    )
    return sets.dropDuplicates(["id"])


def _links_to_smallest(banded: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links between the members of a bucket and its smallest member."""

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        registers = [np.stack(x.to_numpy()).astype(np.int64).view(np.uint16) for x in (a, b)]
        return pd.Series(plausible(*registers, n_a.to_numpy(), n_b.to_numpy(), percent / 100))

    pairs = banded.filter("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b"))
    side = candidates.select("id", F.size("shingles").alias("n"), "bands", "shingles")
    pairs = (
        pairs.distinct()
        .join(side.toDF("a", "n_a", "bands_a", "left"), "a")
        .join(side.toDF("b", "n_b", "bands_b", "right"), "b")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .filter(may_link("bands_a", "bands_b", "n_a", "n_b"))
    )
    common = F.size(F.array_intersect("left", "right"))
    return pairs.filter(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select(
        "a", "b"
    )


def _links_across_groups(
    banded: DataFrame, candidates: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Links (a, b) within buckets whose members are in different groups."""
    grouped = candidates.join(groups, candidates["id"] == groups["node"], "left").select(
        "id", F.size("shingles").alias("n"), "bands", "shingles",
        F.coalesce("component", "id").alias("component"),
    )
    grouped = materialize(grouped, "first_groups")
    rows = banded.filter("size > 2").select("id", "band", "key")
    rows = rows.join(grouped.select("id", "n", "component"), "id")
    inside = rows.groupBy("band", "key", "component").agg(F.sum("n").alias("n"))
    buckets = inside.groupBy("band", "key").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("largest")
    )
    blocks = lambda n: F.ceil(n / F.lit(BUCKET_BLOCK))
    buckets = buckets.filter("total > largest.n").select(
        "band", "key", F.col("largest.component").alias("main"),
        blocks(F.col("total") - F.col("largest.n")).alias("probes"),
        blocks(F.col("total")).alias("all"),
    )
    rows = rows.join(buckets, ["band", "key"])
    block = lambda n: F.pmod(F.xxhash64("id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    probing = rows.filter("component <> main").select(
        "id", "band", "key", F.lit(True).alias("probe"), block("probes").alias("i"),
        each("all").alias("j"),
    )
    probed = rows.select(
        "id", "band", "key", F.lit(False).alias("probe"), each("probes").alias("i"),
        block("all").alias("j"),
    )
    place = ["band", "key", "i", "j"]
    rows = probing.union(probed).join(grouped, "id")
    rows = rows.repartition(*place).sortWithinPartitions(*place)
    schema = T.StructType([T.StructField(c, grouped.schema["id"].dataType) for c in "ab"])
    return rows.mapInPandas(_bucket_links(percent), schema).distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
) -> DataFrame:
    """Link documents by the similarity of their shingle sets and group linked ones.

    One row per row of `docs`: doc_id, n_shingles, component_id (the smallest doc_id that can
    be reached over links, itself included) and kept (doc_id = component_id). Words are runs
    of characters other than white space, with A-Z read as a-z; a text with fewer than
    `shingle_words` words has all of them as its only shingle. Null texts and texts without
    words have no shingles and are linked with nothing. Rows repeated with their doc_id are
    copies of each other and keep it. Other columns of `docs` are not read.

    Equal sets count once, however many copies there are. In each bucket of agreeing sketches
    all members are first compared with the smallest one. Buckets whose members then belong
    to one group have nothing more to tell; in the others, members outside the largest group
    are compared with every member of another group, in blocks that bound a task's memory.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([
        docs.schema["id"], T.StructField("n", T.LongType()),
        T.StructField("content", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    sketches = materialize(docs.mapInArrow(_sketch(shingle_words), schema), "sketches")
    content = ["n", "content"]
    copies = sketches.filter("n > 0").groupBy(*content)
    sets = materialize(
        copies.agg(F.min(F.struct("id", "bands")).alias("first")).select(*content, "first.*"),
        "distinct_sets",
    )
    banded = sets.select("id", "n", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.min("id").alias("low"), F.count("id").alias("size"))
    banded = materialize(
        banded.join(buckets.filter("size > 1"), ["band", "key"]), "shared_buckets"
    )
    candidates = _full_sets_of(docs, banded.select("id").distinct(), shingle_words)
    candidates = materialize(candidates.join(sets.drop(*content), "id"), "candidates")
    links = materialize(_links_to_smallest(banded, candidates, similarity), "first_links")
    rest = _links_across_groups(
        banded, candidates, connected_components(links), similarity
    )
    groups = connected_components(links.union(rest))

    named = sets.join(groups, sets["id"] == groups["node"], "left").select(
        *content, F.coalesce("component", "id").alias("component")
    )
    return (
        sketches.join(named, content, "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, similarity=85)
