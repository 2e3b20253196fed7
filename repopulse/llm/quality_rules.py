"""Rejecting low-quality documents by rules with certified cutoffs.

Fixed rules reject texts that are too short or mostly repetition.  Further
rules compare a measure of the text with a cutoff that is learnt from
labelled documents, separately per language: a cutoff is used only if an
exact binomial test shows that it rejects no more than an agreed share of
good documents.  Cutoffs of one rule are tested from lenient to strict,
stopping at the first that fails, and the error level is divided over rules
and languages (Bonferroni), so the guarantee holds for all of them together
with the chosen confidence.  Without enough labels no cutoff can be
certified and only the fixed rules apply.

Everything runs as DataFrame expressions; texts are read once and never
shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.session import scratch_dir

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words

# Measure -> cutoffs from lenient to strict; a value above the cutoff rejects.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "upper_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_share": [0.25, 0.2, 0.15, 0.1],
    "same_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "same_word_share": [0.98, 0.96, 0.94, 0.92, 0.9, 0.88, 0.86, 0.84, 0.82, 0.8],
}
# At most this share of good documents may be lost, all rules taken together,
# in every language, with this probability of being wrong anywhere.
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts and measures of each row's whole text; a null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.when(F.col("body") == "", F.array().cast("array<string>")).otherwise(F.split("body", r"[ \t-\r]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split = (
        docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), whole.alias("text"),
                    F.btrim(whole, F.lit(SPACE)).alias("body"))
        .withColumn("words", words)
        .withColumn("n_words", F.size("words").cast("long"))
    )
    # One 64-bit hash per window of words.
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), (F.col("n_words") - (WINDOW - 1)).cast("int")),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)),
    ))
    counted = split.select(
        "key", "stratum", "n_words",
        F.length(F.translate("body", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit("[A-Z]")).alias("n_upper"),
        lines.alias("lines"),
        F.size(F.array_distinct("words")).alias("n_different"),
        windows.alias("windows"),
    )
    return _repeated_words(counted).select(
        "key", "stratum", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words"),
        F.size("lines").alias("n_lines"), "n_upper", "n_different",
    )


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add the number of words that lie in a window found more than once."""
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = rows.withColumn("placed", F.when(repeats, F.array_sort(
        F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))
    )))
    # Equal windows are neighbours once sorted.
    again = F.filter("placed", lambda p, i: (
        (F.get("placed", i - 1)["window"] == p["window"]).eqNullSafe(F.lit(True))
        | (F.get("placed", i + 1)["window"] == p["window"]).eqNullSafe(F.lit(True))
    ))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda p: p["at"])), start,
        lambda s, at: F.struct(
            (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n"), (at + WINDOW).alias("end")
        ),
        lambda s: s["n"],
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measures() -> dict[str, Column]:
    """The measures that cutoffs apply to; 0 for a text without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "same_line_share": share("n_dup_lines", "n_lines"),
        "same_word_share": F.when(F.col("n_words") > 0, 1 - share("n_different", "n_words")).otherwise(0.0),
    }


def _log_gamma(x: Column) -> Column:
    """Stirling's series eight steps up, where its error is below 1e-12."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    steps = F.log(x)
    for k in range(1, 8):
        steps = steps + F.log(x + k)
    return series - steps


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), or 1 where k is not below n * p.

    The probability of k itself, times the sum of the ratios of the smaller
    outcomes to it.  Outcomes 40 standard deviations down add nothing to a
    double.
    """
    k, n = k.cast("double"), n.cast("double")
    log_k = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    last = F.greatest(F.lit(0.0), k - 40 * F.sqrt(n * p) - 40).cast("long")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    ratios = F.aggregate(
        F.when(k >= 1, F.sequence(k.cast("long"), last + 1)).otherwise(F.array().cast("array<bigint>")), start,
        lambda s, i: F.struct(
            (s["term"] * i / (n - i + 1) * (1 - p) / p).alias("term"),
            (s["total"] + s["term"] * i / (n - i + 1) * (1 - p) / p).alias("total"),
        ),
        lambda s: s["total"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), F.exp(log_k) * ratios))


def certified_cutoffs(
    good: DataFrame, cutoffs: dict[str, list[float]] = CUTOFFS,
    false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """The strictest certified cutoff per stratum and measure: ``(stratum, measure, cutoff)``.

    ``good`` holds the counts of documents labelled good.  Strata and
    measures without a certified cutoff have no row.
    """
    values = measures()
    levels = F.array(*[
        F.struct(
            F.lit(name).alias("measure"),
            # How many of the cutoffs the value exceeds: the strictest first.
            sum((values[name] > c).cast("int") for c in steps).alias("exceeded"),
        )
        for name, steps in cutoffs.items()
    ])
    counts = (
        good.select("stratum", F.explode(levels).alias("level"))
        .groupBy("stratum", "level.measure", "level.exceeded")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    steps = F.explode(F.map_from_arrays(
        F.array(*map(F.lit, cutoffs)),
        F.array(*[F.array(*[F.lit(float(c)) for c in steps]) for steps in cutoffs.values()]),
    )).alias("measure", "cutoffs")
    grid = counts.select("stratum").distinct().select("stratum", steps).select(
        "stratum", "measure", F.size("cutoffs").alias("n_cutoffs"), F.posexplode("cutoffs").alias("step", "cutoff")
    )
    same = (F.col("c.stratum").eqNullSafe(F.col("g.stratum"))) & (F.col("c.measure") == F.col("g.measure"))
    tested = (
        grid.alias("g").join(counts.alias("c"), same)
        .groupBy("g.stratum", "g.measure", "step", "cutoff")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("exceeded") >= F.col("n_cutoffs") - F.col("step"), F.col("n")).otherwise(0)).alias("lost"),
        )
    )
    strata = F.count_distinct(F.struct("stratum")).alias("strata")
    p_value = binomial_tail(F.col("lost"), F.col("n"), false_rejection / len(cutoffs))
    so_far = Window.partitionBy("stratum", "measure").orderBy("step")
    return (
        tested.join(F.broadcast(counts.agg(strata)))
        .withColumn("passed", p_value * len(cutoffs) * F.col("strata") <= error_level)
        .withColumn("passed", F.min("passed").over(so_far))
        .where("passed")
        .groupBy("stratum", "measure").agg(F.min("cutoff").alias("cutoff"))
    )


def judge(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed`` and ``kept``.

    ``labels`` has the key and a ``quality`` of 1 for good documents; null
    and other values, and labels without a document, are ignored.  A null
    stratum is a stratum of its own.  Repeated rows are judged alike, and
    count as often as they occur.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    counts_dir = scratch_dir(spark, "quality-counts")
    measure(docs, key, text, stratum).write.parquet(counts_dir)
    counts = spark.read.parquet(counts_dir)

    good = labels.where(F.col("quality") == 1).select(F.col(key).alias("key")).distinct()
    cutoffs_dir = scratch_dir(spark, "quality-cutoffs")
    per_stratum = certified_cutoffs(counts.join(good, "key", "left_semi")).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs")
    )
    per_stratum.coalesce(1).write.parquet(cutoffs_dir)
    cutoffs = spark.read.parquet(cutoffs_dir).withColumnRenamed("stratum", "of")

    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    exceeded = F.lit(False)
    for name, value in measures().items():
        exceeded = exceeded | F.coalesce(value > F.try_element_at("cutoffs", F.lit(name)), F.lit(False))
    return counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~exceeded).alias("kept"),
    )


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
