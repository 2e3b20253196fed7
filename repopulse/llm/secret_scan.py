"""Finding leaked credentials in every version of every file, scanning each text once.

Texts are addressed by their SHA-256.  A ledger table remembers which text
has been scanned with which version of the rules, so a run reads the texts
of unseen pairs only; copies, renames and reverts cost nothing.  What was
found is then joined back to every path that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.operators.hot_keys import join_values
from repopulse.operators.row_numbers import numbered, unused_name
from repopulse.session import scratch_dir, ship_package
from repopulse.sinks import fs


@dataclass(frozen=True)
class Rule:
    """A pattern that matches a secret of one kind.

    A match counts if its group ``secret`` (0: all of it) has ``least``
    characters.  ``signs`` are lower-case strings of which every matching
    text holds at least one.
    """

    kind: str
    pattern: str
    least: int = 0
    secret: int = 0
    signs: tuple[str, ...] = ()


# Rules by version.  Publish changed rules under a new version: texts are
# then scanned again with that version only.
RULES = {
    "credentials-1": (
        Rule(
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            least=6, secret=2, signs=("password", "passwd", "secret", "token", "apikey", "api_key"),
        ),
        Rule("access", r"AKIA[A-Z0-9]+", least=20, signs=("akia",)),
        Rule("hex", r"[0-9a-f]{24,}", least=24),
    ),
    "services-1": (
        Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", signs=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
        Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", signs=("xox",)),
        Rule("google", r"AIza[A-Za-z0-9_-]{35}", signs=("aiza",)),
        Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", signs=("eyj",)),
        Rule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", signs=("private key",)),
        Rule("url-login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,128}@", signs=("://",)),
    ),
}

FINDING = "struct<start: long, rank: int, stop: long, kind: string>"
LEDGER = f"blob binary, rule_version string, findings array<{FINDING}>"
FOUND = pa.list_(pa.struct([
    ("start", pa.int64()), ("rank", pa.int32()), ("stop", pa.int64()), ("kind", pa.string()),
]))


def find_secrets(text: str, rules: tuple[Rule, ...]) -> list[dict]:
    """Spans in code points, end exclusive; matches of one kind never overlap."""
    found = []
    lowered = text.lower()
    for rank, rule in enumerate(rules):
        if not rule.signs or any(sign in lowered for sign in rule.signs):
            for match in re.finditer(rule.pattern, text):
                if len(match[rule.secret]) >= rule.least:
                    found.append({"start": match.start(), "rank": rank, "stop": match.end(), "kind": rule.kind})
    return found


def _scan_texts(texts: DataFrame, rules: dict[str, tuple[Rule, ...]]) -> DataFrame:
    """Ledger rows for texts with the rule versions to apply to each."""
    ship_package(texts.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            blobs, versions, findings = [], [], []
            for row in batch.to_pylist():
                text = row["text"].decode(errors="replace")
                for version in row["versions"]:
                    blobs.append(row["blob"])
                    versions.append(version)
                    findings.append(find_secrets(text, rules[version]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blobs, pa.binary()), pa.array(versions, pa.string()), pa.array(findings, FOUND)],
                names=["blob", "rule_version", "findings"],
            )

    return texts.select("blob", "text", "versions").mapInArrow(scan, LEDGER)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All pairs scanned so far; none before the first run."""
    if fs.exists(spark, ledger):
        return spark.read.schema(LEDGER).parquet(ledger)
    return spark.createDataFrame([], LEDGER)


def scan_versions(
    files: DataFrame, ledger: str, path: str = "path", text: str = "text",
    rules: dict[str, tuple[Rule, ...]] = RULES,
) -> DataFrame:
    """Secrets of every row of ``files``: ``(path, blob, findings)``.

    Each row is a version of a file: its path (of any type) and whole text.
    Texts are scanned with each rule version that the ``ledger`` folder does
    not list for them yet, and the results are added to it in one commit, so
    a failed run leaves no half-recorded text.  ``findings`` are sorted by
    start, then by the order of the rules.  A null text counts as empty.
    Repeated rows each get their findings, as do rows with a null path.
    """
    spark = files.sparkSession
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    named = files.select(F.col(path).alias("path"), content.alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256))
    )
    places_dir = scratch_dir(spark, "secret-places")
    named.select("path", "blob").write.parquet(places_dir)
    places = spark.read.parquet(places_dir)

    # One place to read each unseen text from, whatever the number of copies.
    source = places.groupBy("blob").agg(F.min("path").alias("path"))
    pairs = source.withColumn("rule_version", F.explode(F.array(*map(F.lit, rules))))
    unseen = (
        pairs.join(read_ledger(spark, ledger).select("blob", "rule_version"), ["blob", "rule_version"], "left_anti")
        .groupBy(F.col("blob").alias("unseen_blob"), F.col("path").alias("unseen_path"))
        .agg(F.collect_set("rule_version").alias("versions"))
    )
    texts = named.join(
        unseen.hint("shuffle_hash"),
        (named.blob == unseen.unseen_blob) & named.path.eqNullSafe(unseen.unseen_path),
    )
    _scan_texts(texts, rules).write.mode("append").parquet(ledger)

    findings = (
        read_ledger(spark, ledger)
        .where(F.col("rule_version").isin(*rules) & (F.size("findings") > 0))
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_set("findings"))).alias("findings"))
    )
    none = F.array().cast(f"array<{FINDING}>")
    return join_values(places, findings, "blob").select(
        F.col("path").alias(path), "blob", F.coalesce("findings", none).alias("findings")
    )


def _joined(findings) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ","
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with counts per kind of credential."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_versions(docs, scratch_dir(spark, "secret-ledger"), path="doc_id")
    kinds = [rule.kind for rule in RULES["credentials-1"]]
    credentials = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(credentials).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def redact(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``[kind]``; all rows and columns stay.

    Overlapping secrets are replaced once, under the kind that starts first.
    Repeated rows are redacted one by one.
    """
    row, secrets = unused_name(docs, "row"), unused_name(docs, "secrets")
    rows = numbered(docs, row)
    found = scan_versions(rows, ledger, path=row, text=text).where(F.size("findings") > 0).select(
        row, F.col("findings").alias(secrets)
    )
    # Walk over the sorted findings, keeping the text rebuilt so far and the
    # place up to which the original has been used.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state, f):
        plain = F.substring(F.col(text), (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int"))
        return F.when(f["start"] < state["at"], F.struct(
            state["done"].alias("done"), F.greatest(state["at"], f["stop"]).alias("at")
        )).otherwise(F.struct(
            F.concat(state["done"], plain, F.lit("["), f["kind"], F.lit("]")).alias("done"), f["stop"].alias("at")
        ))

    clean = F.aggregate(
        secrets, start, step,
        lambda s: F.concat(s["done"], F.substring(F.col(text), (s["at"] + 1).cast("int"), F.length(text))),
    )
    return rows.join(found.hint("shuffle_hash"), row, "left").select(*[
        F.when(F.col(secrets).isNull(), F.col(c)).otherwise(clean).alias(c) if c == text else c
        for c in docs.columns
    ])
