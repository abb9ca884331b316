"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, base_dir), where `docs` has the columns of the documents
table, and works on all that the stage before it kept. The last one returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.decontamination import benchmark_overlap
from snaprank.llm.language import UNDETERMINED, held_out, identify_languages, language_samples
from snaprank.llm.line_dedup import without_boilerplate
from snaprank.llm.near_dedup import near_duplicates
from snaprank.llm.packing import packed_sequences
from snaprank.sources.storage import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined. Without labels to learn from, these
    are only the ones without a letter."""
    samples = language_samples(docs.filter(~held_out(F.col("doc_id"))))
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    languages = identify_languages(docs, samples)
    return _without(docs, languages.filter(F.col("lang_pred") == UNDETERMINED))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that recur across sources, and drop documents that consist of nothing else."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = without_boilerplate(docs, keep=others)
    cleaned = cleaned.filter("n_removed = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once."""
    return _without(docs, near_duplicates(docs).filter("not kept")).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlap(docs, benchmark).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences, with the vocabulary in the folder $TOKENIZER_DIR."""
    return packed_sequences(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table below `base_dir`, each over the written result
    of the one before."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, base_dir)
