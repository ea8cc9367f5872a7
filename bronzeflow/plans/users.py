"""User profile files: strict bronze load, validation, silver merge and history.

Every landed file is read.  A file is valid when its content is one strict
JSON object holding a ``users`` array whose elements have the declared
profile shape: all 15 profile keys and the nested address with coordinates
present, each value of its JSON type.  Explicit nulls in scalar fields and
extra keys are allowed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import jsonspec as J
from ..operators.nested import explode_rows
from ..session import scratch_dir
from ..sinks import silver, store
from ..sources import landed
from ..sources.files import scan_json_document

COORDINATES_SPEC = J.Obj((("lat", "double"), ("lng", "double")))

ADDRESS_SPEC = J.Obj((
    ("address", "string"),
    ("city", "string"),
    ("state", "string"),
    ("stateCode", "string"),
    ("postalCode", "string"),
    ("coordinates", COORDINATES_SPEC),
    ("country", "string"),
))

USER_SPEC = J.Obj(
    tuple((f.name, f.dataType.simpleString()) for f in schemas.USERS.fields) + (("address", ADDRESS_SPEC),)
)

USER_FILE_SPEC = J.Obj((("users", J.Arr(USER_SPEC)),))

PROFILE_FIELDS = [f.name for f in schemas.USERS.fields]

def address_columns() -> list:
    """The user_address columns flattened from the nested address."""
    return [
        F.col("address.address").alias("address"),
        F.col("address.city").alias("city"),
        F.col("address.state").alias("state"),
        F.col("address.stateCode").alias("stateCode"),
        F.col("address.postalCode").alias("postalCode"),
        F.col("address.coordinates.lat").alias("latitude"),
        F.col("address.coordinates.lng").alias("longitude"),
        F.col("address.country").alias("country"),
    ]

SILVER_USERS = T.StructType(
    list(schemas.USERS.fields)
    + [T.StructField("doc_id", T.LongType()), T.StructField("modified_at", T.TimestampNTZType()),
       T.StructField("pos", T.IntegerType())]
)

SILVER_ADDRESS = T.StructType(
    list(schemas.USER_ADDRESS.fields)
    + [T.StructField("doc_id", T.LongType()), T.StructField("modified_at", T.TimestampNTZType()),
       T.StructField("pos", T.IntegerType())]
)


def check_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed content) and ``problems`` to landed user files."""
    return docs.withColumn("doc", J.parse_document(F.col("content"))).withColumn(
        "problems", J.document_problems(F.col("doc"), USER_FILE_SPEC).cast(schemas.PROBLEMS)
    )


def problem_report(checked: DataFrame) -> DataFrame:
    """One row per (file, problem, field)."""
    return explode_rows(checked, "problems", ["doc_id", "path"], "p").select("doc_id", "path", "p.problem", "p.field")


def require_valid(checked: DataFrame) -> DataFrame:
    """Keep the files, failing the job if any file has a problem."""
    message = F.concat_ws(
        "", F.lit("invalid user file "), F.col("path"), F.lit(": "), F.to_json(F.col("problems"))
    )
    checked_doc = F.when(F.size("problems") == 0, F.col("doc")).otherwise(F.raise_error(message))
    return checked.withColumn("doc", checked_doc)


def user_rows(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per user element of valid files, typed, with its position."""
    users = J.typed(F.col("doc"), J.Arr(USER_SPEC), "$.users")
    own = ["doc_id", "path", "modified_at", *(keep or [])]
    return explode_rows(valid.withColumn("_users", users), "_users", own, "user", "pos").select(*own, "pos", "user.*")


def users_of(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return rows.select(*PROFILE_FIELDS, *(keep or []))


def user_address_of(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return rows.select(F.col("id").alias("user_id"), *address_columns(), *(keep or []))


def sorted_files(files: DataFrame, keep: list[str] | None = None) -> dict:
    """The bronze tables of checked files: valid ones unnested, the others in ``user_quarantine`` with their problems."""
    rows = user_rows(files.where(F.size("problems") == 0), keep)
    bad = files.where(F.size("problems") > 0).select("doc_id", "path", "content", "problems", *(keep or []))
    return {
        "users": (users_of(rows, keep), schemas.USERS),
        "user_address": (user_address_of(rows, keep), schemas.USER_ADDRESS),
        "user_quarantine": (bad, schemas.USER_QUARANTINE),
    }


def load_users(spark: SparkSession, docs: DataFrame, root: str, strict: bool = True, before_write=None, accounts: bool = False) -> dict:
    """Load users and user_address from every file as one batch.

    With ``accounts``, ``user_file_accounts`` tells what became of each file;
    ``docs`` then has its size in ``bytes``.
    """
    checked = check_documents(docs)
    files = (require_valid(checked) if strict else checked).persist(StorageLevel.MEMORY_AND_DISK)
    tables = sorted_files(files)
    if strict:
        del tables["user_quarantine"]
    if accounts:
        good = F.size("problems") == 0
        users = F.when(good, F.size(J.elements(J.member(F.col("doc"), "users")))).otherwise(0)
        status = F.when(F.col("bytes") == 0, "empty").when(good, "loaded").otherwise("quarantined")
        told = files.select("path", "bytes", users.alias("loaded"), F.lit(0).alias("bad_records"), status.alias("status"))
        tables["user_file_accounts"] = (told, schemas.FILE_ACCOUNTS)
    batch_id = store.new_batch_id("users")
    try:
        counts = store.load_source(spark, root, "users", tables, batch_id, before_write)
    finally:
        files.unpersist()
    return {"batch_id": batch_id, "counts": counts}


def load_user_files(spark: SparkSession, paths: list[str] | str, root: str) -> dict:
    """Load JSON files by path; invalid and empty ones go whole to ``user_quarantine`` with their problems.

    ``user_file_accounts`` has one row for each file.
    """
    result = load_users(spark, scan_json_document(spark, paths), root, strict=False, accounts=True)
    del result["counts"]["user_file_accounts"]  # not input of the load
    return result


def valid_rows(docs: DataFrame) -> DataFrame:
    """User elements of every valid file (all versions, repeats kept)."""
    return user_rows(check_documents(docs).where(F.size("problems") == 0))


def latest_profiles(rows: DataFrame) -> DataFrame:
    """One row per user id from the latest file holding it.

    Order: file ``modified_at``, then ``doc_id``, then position in the file,
    so a repeated id inside one file keeps its last element.
    """
    keep = PROFILE_FIELDS + ["address", "doc_id", "modified_at", "pos"]
    return silver.pick_latest(rows.select(*keep), ["id"], ["modified_at", "doc_id", "pos"])


def profiles_with_address(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile per user id, with the address of the winning element."""
    latest = latest_profiles(valid_rows(landed.user_documents(spark, folder)))
    return latest.select(*PROFILE_FIELDS, "doc_id", "modified_at", *address_columns())


# Jobs over the landing folder -------------------------------------------------


def _load(spark: SparkSession, folder: str, strict: bool) -> tuple[str, dict]:
    root = scratch_dir(spark, "bronze")
    return root, load_users(spark, landed.user_documents(spark, folder), root, strict=strict)


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of users with user_address; returns the published users."""
    root, result = _load(spark, folder, strict=True)
    return store.read_table(spark, root, "users", schemas.USERS, [result["batch_id"]])


def flatten_user_address(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of users with user_address; returns the published addresses."""
    root, result = _load(spark, folder, strict=True)
    return store.read_table(spark, root, "user_address", schemas.USER_ADDRESS, [result["batch_id"]])


def validate_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of the strict user load that each landed file breaks."""
    return problem_report(check_documents(landed.user_documents(spark, folder)))


def merge_users(spark: SparkSession, root: str, docs: DataFrame) -> None:
    """Upsert the users and addresses of valid files into the silver tables."""
    merge_checked_users(spark, root, check_documents(docs))


def merge_checked_users(spark: SparkSession, root: str, files: DataFrame) -> None:
    """As :func:`merge_users`, from files that :func:`check_documents` has parsed."""
    rows = user_rows(files.where(F.size("problems") == 0)).persist(StorageLevel.MEMORY_AND_DISK)
    order = ["modified_at", "doc_id", "pos"]
    addresses = rows.select(F.col("id").alias("user_id"), *address_columns(), "doc_id", "modified_at", "pos")
    try:
        silver.merge(spark, root, "silver_users", SILVER_USERS, rows.select(*PROFILE_FIELDS, "doc_id", "modified_at", "pos"), ["id"], order)
        silver.merge(spark, root, "silver_user_address", SILVER_ADDRESS, addresses, ["user_id"], order)
    finally:
        rows.unpersist()


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    """The merged silver users table in its published columns."""
    return silver.current(spark, root, "silver_users", SILVER_USERS).drop("pos")


def merge_users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed file into silver users; returns the merged table."""
    root = scratch_dir(spark, "silver")
    merge_users(spark, root, landed.user_documents(spark, folder))
    return silver_users(spark, root)


TRACKED = ["firstName", "lastName", "email", "phone", "address", "city", "state", "postalCode"]


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history: one row per user per distinct consecutive version."""
    rows = valid_rows(landed.user_documents(spark, folder)).select(
        "id", "modified_at", "doc_id", "pos", "firstName", "lastName", "email", "phone",
        F.col("address.address").alias("address"), F.col("address.city").alias("city"),
        F.col("address.state").alias("state"), F.col("address.postalCode").alias("postalCode"),
    )
    w = Window.partitionBy("id").orderBy("modified_at", "doc_id", "pos")
    tracked = F.struct(*TRACKED)
    starts = rows.withColumn("_prev", F.lag(tracked).over(w)).where(
        F.col("_prev").isNull() | ~tracked.eqNullSafe(F.col("_prev"))
    )
    v = Window.partitionBy("id").orderBy("modified_at", "doc_id", "pos")
    return starts.select(
        "id",
        F.row_number().over(v).cast("bigint").alias("version"),
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(v).alias("valid_to"),
        F.lead("modified_at").over(v).isNull().alias("is_current"),
        *TRACKED,
    )


def duplicate_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content equals that of an earlier landed file, byte for byte.

    Equal SHA-256 digests and lengths stand for equal content, so the texts
    themselves are never shuffled. The first file of each digest is found by
    partial aggregation, however often it was delivered again.
    """
    docs = landed.user_documents(spark, folder)
    keyed = docs.select("doc_id", "path", "modified_at", F.sha2("content", 256).alias("h"), F.length("content").alias("n"))
    first = keyed.groupBy("h", "n").agg(F.min(F.struct("modified_at", "doc_id", "path")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return (
        keyed.join(first.where("copies > 1"), ["h", "n"])
        .where(F.col("doc_id") != F.col("first.doc_id"))
        .select("doc_id", "path", F.col("first.doc_id").alias("first_doc_id"), F.col("first.path").alias("first_path"))
    )


def user_ids_in_parseable_files(docs: DataFrame) -> DataFrame:
    """Distinct ``id`` values of every user element of files that parse as a
    JSON object with a ``users`` array, whether or not the file is valid."""
    doc = J.parse_document(F.col("content"))
    users = J.elements(J.member(doc, "users"))
    return (
        docs.select(F.explode(users).alias("u"))
        .select(F.try_variant_get("u", "$.id", "bigint").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def users_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Number of latest profiles per (country, state) of their address."""
    p = profiles_with_address(spark, folder)
    return p.groupBy("country", "state").agg(F.count(F.lit(1)).alias("users"))


def user_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profiles by gender and ten-year age band, with mean height and weight."""
    p = profiles_with_address(spark, folder)
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    return p.groupBy("gender", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("height").alias("avg_height"),
        F.avg("weight").alias("avg_weight"),
    )


def user_geo_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profiles counted per one-degree latitude and longitude cell."""
    p = profiles_with_address(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return p.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lng_cell")
    ).agg(F.count(F.lit(1)).alias("users"))


def identity_links(rows: DataFrame) -> DataFrame:
    """Link values of user occurrences: normalised email and phone digits.

    Emails are trimmed and lower-cased; phones keep only their digits.
    NULL, empty and digit-less values link nothing.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    values = F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(phone != "", F.concat(F.lit("p:"), phone)),
    )
    return rows.select("id", F.explode(values).alias("value")).where(F.col("value").isNotNull())


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group user ids sharing an email or phone, directly or by a chain."""
    from ..operators.components import connected_components

    rows = valid_rows(landed.user_documents(spark, folder)).where(F.col("id").isNotNull())
    return connected_components(rows.select("id"), identity_links(rows))
