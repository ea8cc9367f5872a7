"""Secret scanning with a ledger of text blobs that have been scanned.

Every version of a text is named by its SHA-256. A run scans only the pairs
of blob and rule version that the ledger lacks, appends one row for each of
them, and joins all findings back to every place that holds the blob. Only
DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Texts without a match of ``hint`` are passed over.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, r"(?i:passw|secret|token|api_?key)"),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20, r"AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, r"PRIVATE KEY-----"),
    SecretRule("platform", r"\b(?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 1, r"gh[pousr]_|github_pat_|xox[abprs]-|sk_live_"),
)
#: Raise with every change of the rules: all blobs are then scanned anew.
RULES_VERSION = 1

_SPAN = "array<struct<start: int, rank: int, kind: string, end: int>>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Character spans of a rule's matches, from the lengths of the matches and of the gaps between them."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(
                part["value"] >= rule.least,
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + part["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                    (done["at"] + part["gap"] + part["size"]).alias("end"),
                ))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(rule.hint), walked).otherwise(F.array().cast(_SPAN))


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All findings in a text, by start and then by the order of the rules. NULL has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.flatten(F.array(*[_spans(text, rule, rank) for rank, rule in enumerate(rules)])))


def scan_new_blobs(places: DataFrame, ledger: str, version: int = RULES_VERSION, rules: tuple[SecretRule, ...] = RULES) -> int:
    """Scan each text of ``places`` (``path, text``) that the ledger lacks under this version; returns how many.

    The ledger is a folder of Parquet files with one row per blob and rule
    version. It is only appended to, and a run that fails adds nothing.
    """
    spark = places.sparkSession
    blobs = places.select("path", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    one = blobs.groupBy("blob").agg(F.min("path").alias("path"))
    seen = _read_ledger(places, ledger)
    if seen is not None:
        one = one.join(seen.where(F.col("version") == version).select("blob"), "blob", "left_anti")
    texts = places.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", F.sha2("text", 256))
    fresh = texts.join(one, texts["path"].eqNullSafe(one["path"]) & (texts["own"] == one["blob"]), "left_semi")
    found = fresh.select(F.col("own").alias("blob"), F.lit(version).alias("version"), secret_spans(F.col("text"), rules).alias("spans")).dropDuplicates(["blob"])
    before = 0 if seen is None else seen.count()
    found.write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger).count() - before


def _read_ledger(places: DataFrame, ledger: str) -> DataFrame | None:
    spark = places.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.parquet(ledger) if exists else None


def secret_findings(places: DataFrame, ledger: str, version: int = RULES_VERSION) -> DataFrame:
    """``path, spans`` for every row of ``places``, from the ledger's findings for its text."""
    known = places.sparkSession.read.parquet(ledger).where(F.col("version") == version).select("blob", "spans")
    held = places.select("path", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return held.join(known, "blob", "left").select("path", "blob", "spans")
