"""Remove boilerplate lines: those that recur on many distinct sites, or are long and recur at all.

The number of sites that carry a line is estimated with a HyperLogLog sketch per line hash;
sketches merge, so a very common line costs no more than one sketch per task. Only lines whose
estimate is near the threshold get an exact count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize

#: A short line on at least this many sites is boilerplate. The longer a line, the less it repeats
#: by chance, so the number falls evenly with its words.
MIN_SITES = 5
#: Lines of at least so many words are boilerplate in any two documents, also of one site.
PASSAGE_WORDS = 51
#: Estimates within this share of the threshold are counted exactly; it is over ten standard
#: errors of a sketch with 2**12 registers.
NEAR = 0.2

#: White space that does not count at the ends of a line, such as the first half of a CR LF.
BLANKS = " \t\r\v\f"

LINE = ["line", "check"]


def _lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of every line that is not blank, with its place and the number of sites that make
    it boilerplate. For a passage, each document is a site."""
    split = F.posexplode(F.split("text", "\n")).alias("at", "value")
    line = F.btrim("value", F.lit(BLANKS))
    words = F.size(F.split(line, r"\s+"))
    fewer = F.floor(words * max(min_sites - 2, 0) / PASSAGE_WORDS)
    needed = F.greatest(F.lit(min(min_sites, 2)), min_sites - fewer)
    site = F.when(words >= PASSAGE_WORDS, F.col("id").cast("string")).otherwise(F.col("site"))
    return docs.select("id", "site", split).filter(F.col("value").rlike(r"\S")).select(
        "id", site.alias("site"), "at", F.xxhash64(line).alias("line"),
        F.hash(line).alias("check"), needed.cast("int").alias("needed"),
    )


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """The lines (hashes) on at least `needed` sites, with the smallest id that has each."""
    counted = lines.groupBy(*LINE).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.min("site").alias("low"), F.max("site").alias("high"), F.min("needed").alias("needed"),
    )
    # A line on several sites has as many rows and at least two different sites.
    common = counted.filter("n >= needed and (needed = 1 or low <> high)")
    common = materialize(common.select(*LINE, "first", "needed"), "common_lines")
    # Where two sites are enough, they have been seen.
    certain = common.filter("needed <= 2").select(*LINE)
    found = lines.join(common.filter("needed > 2").select(*LINE), LINE, "left_semi")
    sites = found.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"),
        F.min("needed").alias("needed"),
    )
    sites = materialize(sites, "line_sites")
    margin = F.greatest(F.lit(1.0), NEAR * F.col("needed"))
    near = F.abs(F.col("sites") - F.col("needed")) <= margin
    exact = (
        found.join(sites.filter(near), LINE, "left_semi").select(*LINE, "needed", "site")
        .distinct().groupBy(*LINE, "needed").count().filter("count >= needed").select(*LINE)
    )
    clear = sites.filter(~near & (F.col("sites") > F.col("needed"))).select(*LINE)
    return common.select(*LINE, "first").join(certain.union(clear).union(exact), LINE)


def without_boilerplate(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Texts without lines that recur on at least `min_sites` distinct sites, or fewer if long:
    from PASSAGE_WORDS words on, two documents are enough.

    One row per row of `docs`: doc_id, text (the remaining lines), n_lines and n_removed. Lines
    end at line feeds; white space around them is ignored in comparisons, and blank lines stay.
    The document with the smallest id keeps a boilerplate line, so that nothing vanishes from the
    corpus; there, it keeps the first copy only. A null text stays null and has 0 lines; a null site counts
    as one site. Rows repeated with their doc_id lose the same lines. Columns named in `keep`
    follow unchanged, in front of the counts; others are not read.
    """
    site = F.col(site) if isinstance(site, str) else site
    docs = docs.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"),
        F.coalesce(site.cast("string"), F.lit("")).alias("site"),
        F.struct(F.lit(0), *keep).alias("kept_columns"),
    )
    lines = _lines(docs, min_sites)
    known = boilerplate_lines(lines)
    found = lines.join(materialize(known, "boilerplate"), LINE)
    kept = found.filter("id = first").groupBy(*LINE).agg(F.min("at").alias("kept"))
    found = found.join(kept, LINE).filter("id <> first or at <> kept")
    removed = found.groupBy("id").agg(F.collect_set("at").alias("removed"))
    values = F.split("text", "\n")
    rest = F.filter(values, lambda _, at: ~F.array_contains("removed", at))
    rows = docs.join(removed, "id", "left")
    return rows.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(rest, "\n")).alias("text"),
        *[F.col("kept_columns").getField(c).alias(c) for c in keep],
        F.coalesce(F.size(values), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its boilerplate lines; a source counts as a site."""
    return without_boilerplate(spark.read.parquet(f"{base_dir}/documents.parquet"))
