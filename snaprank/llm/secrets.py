"""Find credentials in texts: by their form, and by how random they look.

Long runs of encoding characters are tested for randomness. A run counts as random if a
chi-squared test does not tell its characters from a uniform draw of its alphabet, its serial
correlation is that of independent draws, and it is unlikely as ordinary text: too few repeated
letters and too many changes between upper case, lower case and digits or, in a run of one letter
case, too few of the letters that are common in most languages. The last is a p-value, and the
share of false discoveries is controlled over all distinct runs of similar length. Digits alone
are never unlikely: nothing sets a random number apart from any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize

KEYWORD = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
ASSIGNMENT = KEYWORD + r"\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED = 6

RUN = "[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.01
#: Chance that two letters of ordinary text are equal, and three; chance that its next
#: character is of another class.
PAIR, TRIPLE, CHANGE = 0.065, 0.0055, 0.1
#: Letters that make up this share of ordinary text in most languages of Latin script.
COMMON_LETTERS, COMMON = "etaoinshr", 0.65
#: Standard deviations that a random run may be off in the uniformity and correlation tests.
TOLERANCE = 4.0

#: Matches are added up in blocks of this many, so that the cost grows in line with their number.
BLOCK = 256


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Every match, leftmost first: structs of start, kind, end (code points) and value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(matches.alias("value"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(done: Column, match: Column) -> Column:
        start = done["upto"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
            match["value"].alias("value"),
        )
        return F.struct(end.alias("upto"), F.array_append(done["spans"], span).alias("spans"))

    def add_block(pairs: Column, blocks: Column, at: Column) -> Column:
        first = F.struct(F.element_at(blocks, -1)["upto"].alias("upto"), empty.alias("spans"))
        return F.array_append(blocks, F.aggregate(F.slice(pairs, at, F.lit(BLOCK)), first, add))

    def located(pairs: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        none = F.array(F.struct(F.lit(0).alias("upto"), empty.alias("spans")))
        blocks = F.aggregate(begins, none, lambda done, at: add_block(pairs, done, at))
        return F.flatten(F.transform(blocks, lambda block: block["spans"]))

    # Inside the function the matches are a value; named there directly, they would be searched
    # for again in each block.
    found = F.transform(F.array(pairs), located)[0]
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _joined(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def random_runs(runs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Those of the distinct strings in column `value` that are random."""
    value, n = F.col("value"), F.length("value")
    one_case = value.rlike("^([a-z]+|[A-Z]+)$")
    hexadecimal = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    alphabet = (
        F.when(value.rlike("^[0-9]+$"), 10).when(hexadecimal, 16)
        .when(one_case, 26).when(value.rlike("^[A-Za-z]+$"), 52)
        .when(value.rlike("^([a-z2-7]+|[A-Z2-7]+)$"), 32)
        .when(value.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), 36).when(value.rlike("^[A-Za-z0-9]+$"), 62)
        .otherwise(64)
    )
    squares = F.aggregate(
        F.array_distinct("chars"), F.lit(0.0),
        lambda total, c: total + F.pow(F.col("n") - F.length(F.replace(value, c)), F.lit(2)),
    )
    classes = value
    for name, members in (("a", "[a-z]+"), ("A", "[A-Z]+"), ("0", "[0-9]+"), ("-", "[+/_-]+")):
        classes = F.regexp_replace(classes, members, name)
    centred = F.transform("codes", lambda c: c - F.aggregate("codes", F.lit(0.0), lambda a, b: a + b)
                          / F.size("codes"))
    tested = (
        runs.select("value").distinct()
        .select("value", n.cast("double").alias("n"), F.split("value", "").alias("chars"),
                alphabet.alias("k"), F.length(classes).alias("classes"), one_case.alias("one_case"),
                F.length(F.regexp_replace(F.lower(value), f"[^{COMMON_LETTERS}]", "")).alias("common"))
        .withColumn("squares", squares)
        .withColumn("codes", F.transform("chars", lambda c: F.ascii(c).cast("double")))
        .withColumn("centred", centred)
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    lagged = F.zip_with(
        F.slice("centred", F.lit(1), F.size("centred") - 1),
        F.slice("centred", F.lit(2), F.size("centred") - 1), lambda a, b: a * b,
    )
    size, k = F.col("n"), F.col("k")
    uniform = (k * F.col("squares") / size - size - (k - 1)) / F.sqrt(2 * (k - 1))
    serial = total(lagged) / total(F.transform("centred", lambda c: c * c)) * F.sqrt(size)
    pairs = size * (size - 1)
    spread = F.sqrt(2 * pairs * (PAIR - PAIR**2) + 4 * pairs * (size - 2) * (TRIPLE - PAIR**2))
    repeats = (F.col("squares") - size - pairs * PAIR) / spread
    changes = (CHANGE * (size - 1) - (F.col("classes") - 1)) / F.sqrt(
        CHANGE * (1 - CHANGE) * (size - 1)
    )
    common = (F.col("common") - COMMON * size) / F.sqrt(COMMON * (1 - COMMON) * size)
    unlikely = (
        F.when(k == 10, 0.0).when(F.col("one_case"), common)
        .otherwise((repeats + changes) / F.sqrt(F.lit(2.0)))
    )
    both = F.least(unlikely, F.lit(0.0))
    # exp(-z * z / 2) / 2 is above the tail of the normal distribution. Runs are counted by the
    # power of two below their length and by p-value in steps, so the ranking stays small.
    tested = materialize(tested.select(
        "value", F.floor(F.log2(size)).alias("band"),
        F.least(F.floor(10 * both * both / 2), F.lit(1000)).alias("step"),
        ((uniform <= TOLERANCE) & (F.abs(serial) <= TOLERANCE)).alias("regular"),
    ), "tested_runs")
    steps = tested.groupBy("band", "step").agg(F.count("value").alias("n"))
    ranked = Window.partitionBy("band")
    rank = F.sum("n").over(ranked.orderBy(F.desc("step")))
    p = F.exp(-F.col("step") / 10) / 2
    passed = p * F.sum("n").over(ranked) <= false_discoveries * rank
    least = steps.withColumn("passed", passed).filter("passed").groupBy("band").agg(
        F.min("step").alias("least")
    )
    return tested.join(least, "band").filter("regular and step >= least").select("value")


def secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Credentials in each whole text.

    One row per row of `docs`: doc_id, n_assign (a keyword with a value of 6 characters or more),
    n_access (access key ids), n_hex (24 hexadecimal digits or more), base_sha256 (of these spans)
    and spans (with random runs outside them, kind `random`). A span reads kind:start:end in code
    points, end exclusive; they are sorted by start and comma-joined. Null counts as an empty
    text. Rows repeated with their doc_id give equal rows. Other columns are not read.
    """
    kinds = ["assign", "access", "hex", "random"]
    text = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("id"),
        F.filter(_spans(text, ASSIGNMENT, 0), lambda s: F.length(
            F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= MIN_ASSIGNED).alias("assign"),
        _spans(text, ACCESS_KEY, 1).alias("access"), _spans(text, HEX, 2).alias("hex"),
        _spans(text, RUN, 3).alias("runs"),
    )
    base = F.concat("assign", "access", "hex")
    # Access keys and hexadecimal digits are always part of one run, so its value tells.
    apart = lambda run: ~run["value"].rlike(f"{ACCESS_KEY}|{HEX}") & ~F.exists(
        "assign", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"])
    )
    found = found.withColumn("base", base).withColumn("runs", F.filter("runs", apart))
    found = materialize(found, "secret_spans")
    runs = found.select("id", F.explode("runs").alias("run")).distinct()
    chosen = random_runs(runs.select("run.value"))
    added = runs.join(chosen, runs["run.value"] == chosen["value"]).groupBy("id").agg(
        F.collect_list("run").alias("random")
    )
    none = F.slice("runs", 1, 0)
    every = F.concat("base", F.coalesce("random", none))
    return found.join(added, "id", "left").select(
        F.col("id").alias("doc_id"),
        *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds[:3]),
        F.sha2(_joined(F.col("base"), kinds).cast("binary"), 256).alias("base_sha256"),
        _joined(every, kinds).alias("spans"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
