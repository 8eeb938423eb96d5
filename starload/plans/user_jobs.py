"""Ingestion jobs: people-API responses to flat user rows and CSV, and landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.aggregates import count_by
from starload.operators.ordering import head_numbered
from starload.plans.store import WarehouseStore
from starload.session import scratch_path
from starload.sources.csv_lines import bind_header, csv_records, landed_files
from starload.sources.files import csv_sink, json_scan, json_sink
from starload.sources.landed import read_landed
from starload.sources.staging import staging_reload

USER_FIELDS = ["first_name", "last_name", "country", "email"]
# Nested paths of the four flattened user fields.
USER_PATHS = {"first_name": "name.first", "last_name": "name.last", "country": "location.country",
              "email": "email"}
USERS_PREFIX = "landing/users/"
AMOUNTS_PREFIX = "landing/amounts/"
SAMPLE_SIZE = 5
# A valid integer field: optional sign and decimal digits (after trimming ASCII spaces).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def user_records(responses: DataFrame, paths: dict[str, str] = USER_PATHS) -> DataFrame:
    """One row per element of ``results`` with its 0-based position and the fields at the nested `paths`.

    Null or empty results give none. Only the named fields are read from the files.
    """
    fields = F.arrays_zip(*[F.col(f"results.{p}") for p in paths.values()])
    return responses.select("response_id", "fetched_at", F.posexplode(fields).alias("pos", "r")) \
        .select("response_id", "fetched_at", "pos", "r.*").toDF("response_id", "fetched_at", "pos", *paths)


def flatten_users(records: DataFrame) -> DataFrame:
    """The four user fields, unchanged (null when missing), with the place they came from."""
    return records.select("response_id", "pos", *USER_FIELDS)


def users_json_to_csv_to(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Flatten user records; write complete ones as a headed CSV and quarantine the rest."""
    flat = flatten_users(user_records(read_landed(spark, source_dir, "user_responses")))
    complete = F.lit(True)
    for c in USER_FIELDS:
        complete = complete & F.col(c).isNotNull()
    store = WarehouseStore(spark, out_dir)
    flat = store.replace("flat_users", flat)
    store.replace("user_quarantine", flat.where(~complete))
    good = flat.where(complete)
    csv_sink(good, f"{out_dir}/users_csv", USER_FIELDS)
    return good


def users_json_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten fetched user records to the four fields and write them as CSV."""
    return users_json_to_csv_to(spark, source_dir, scratch_path(spark, "users"))


def users_json_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the API responses as raw JSON Lines, read them back by schema and flatten the user fields.

    The landed files keep every field of a response, so later jobs can take others from them.
    """
    responses = read_landed(spark, source_dir, "user_responses")
    landing = scratch_path(spark, "responses_json")
    json_sink(responses, landing)
    return flatten_users(user_records(json_scan(spark, landing, responses.schema)))


def user_record_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses, failed responses and fetched records."""
    r = read_landed(spark, source_dir, "user_responses")
    return r.agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("results").isNull()).alias("failed_responses"),
                 F.coalesce(F.sum(F.coalesce(F.size("results"), F.lit(0))), F.lit(0)).cast("bigint")
                 .alias("records"))


def user_sample_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five records in source order, numbered from 1."""
    recs = user_records(read_landed(spark, source_dir, "user_responses")).select(
        "response_id", "pos", "first_name", "last_name")
    top = head_numbered(recs, SAMPLE_SIZE, [F.col("response_id"), F.col("pos")])
    return top.select("n", "first_name", "last_name")


def users_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """User records per exact country value (null and empty are separate groups)."""
    recs = user_records(read_landed(spark, source_dir, "user_responses"), {"country": USER_PATHS["country"]})
    return count_by(recs, ["country"], "users")


def distinct_user_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person (login uuid): the latest fetched copy and the number of fetches."""
    recs = user_records(read_landed(spark, source_dir, "user_responses"), {"uuid": "login.uuid"} | USER_PATHS).where(
        F.col("uuid").isNotNull())
    latest = F.max(F.struct("fetched_at", "response_id", (-F.col("pos")).alias("neg_pos"), *USER_FIELDS))
    per = recs.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("fetches"), latest.alias("_l"))
    return per.select("uuid", "fetches", *[F.col(f"_l.{c}").alias(c) for c in USER_FIELDS])


# ---------------------------------------------------------------- raw documents

# Where a user lives; the API sends a postcode as a number or as text, so its type is left open.
ADDRESS_TYPE = ("array<struct<location: struct<street: struct<number: bigint, name: string>, city: string, state: string, "
                "country: string, postcode: variant>>>")


def load_user_addresses(store: WarehouseStore, documents: DataFrame) -> DataFrame:
    """Stores the address of every user record in raw API responses (``response_id``, ``document``).

    Numbers and texts both survive as postcodes, with their type beside them.  Documents that are not whole JSON go to the
    table ``broken_responses`` with their text, users without a country also to ``users_without_country``.
    """
    parsed = documents.withColumn("_json", F.try_parse_json("document"))
    store.replace("broken_responses", parsed.where(F.col("_json").isNull()).drop("_json"))
    users = F.variant_get("_json", "$.results", ADDRESS_TYPE)
    place, postcode = F.col("user.location"), F.col("user.location.postcode")
    text = postcode.cast("string")
    kind = F.when(F.schema_of_variant(postcode) == "STRING", "string").otherwise("number")
    addresses = store.replace("user_addresses", parsed.where(F.col("_json").isNotNull()).select(
        "response_id", F.posexplode(users).alias("pos", "user")).select(
        "response_id", "pos", place["street"]["number"].alias("street_number"), place["street"]["name"].alias("street_name"),
        *(place[c].alias(c) for c in ("city", "state", "country")), text.alias("postcode"),
        F.when(text.isNotNull(), kind).alias("postcode_type")))
    store.replace("users_without_country", addresses.where(F.col("country").isNull()).select("response_id", "pos"))
    store.commit()
    return addresses


# ---------------------------------------------------------------- landed CSV files

def _records(spark, source_dir, prefix):
    return csv_records(landed_files(read_landed(spark, source_dir, "csv_landing"), prefix))


def parse_users_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return bind_header(_records(spark, source_dir, USERS_PREFIX), USER_FIELDS)


def csv_scan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed users CSV records, fields bound by header name."""
    return parse_users_csv(spark, source_dir).select("file_name", F.col("line_no").cast("int"), *USER_FIELDS)


def users_csv_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate-and-load the parsed users into ``users_staging`` (twice: never doubled)."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    rows = parse_users_csv(spark, source_dir).select(*USER_FIELDS)
    first = staging_reload(store, "users_staging", rows)
    again = staging_reload(store, "users_staging", rows)
    if first != again:
        raise RuntimeError(f"users_staging reload is not repeatable: {first} then {again} rows")
    return store.read("users_staging")


def _valid_integer(field):
    """The field as a 64-bit integer, or null unless it is a sign and digits that fit."""
    trimmed = F.regexp_replace(field, r"^ +| +\z", "")
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def typed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts records with typed values (null when invalid) and a reject reason."""
    recs = bind_header(_records(spark, source_dir, AMOUNTS_PREFIX), ["order_id", "amount"])
    oid, amt = _valid_integer(F.col("order_id")), _valid_integer(F.col("amount"))
    reason = (F.when(F.col("field_count") != 2, F.lit("field_count"))
              .when(oid.isNull(), F.lit("bad_order_id")).when(amt.isNull(), F.lit("bad_amount")))
    return recs.select("file_name", F.col("line_no").cast("int"), "raw", oid.alias("order_id"),
                       amt.alias("amount"), reason.alias("reason"))


def csv_scan_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts records with exactly two valid integer fields."""
    return typed_amounts(spark, source_dir).where(F.col("reason").isNull()) \
        .select("file_name", "line_no", "order_id", "amount")


def amount_csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts records that cannot be typed, with their raw text and reason."""
    return typed_amounts(spark, source_dir).where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "raw", "reason")


def amount_csv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per amounts file: total, count and mean, or status 'error' when a record was rejected."""
    files = landed_files(read_landed(spark, source_dir, "csv_landing"), AMOUNTS_PREFIX).select("file_name").distinct()
    per = typed_amounts(spark, source_dir).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
        F.sum(F.when(F.col("reason").isNull(), F.col("amount").cast("decimal(38,0)"))).alias("_total"),
        F.count_if(F.col("reason").isNull()).alias("_n"))
    joined = files.join(per, "file_name", "left")
    ok = F.coalesce(F.col("_bad"), F.lit(0)) == 0
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, total).alias("total"), F.when(ok, n).alias("row_count"),
        F.when(ok, F.coalesce(F.try_divide(total.cast("double"), n), F.lit(0.0))).alias("mean"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_RECORDS = """
(SELECT response_id, generate_subscripts(results, 1) - 1 AS pos, unnest(results) AS r FROM user_responses)"""

USERS_JSON_LANDING_SQL = f"""
SELECT response_id, CAST(pos AS INTEGER) AS pos, r.name.first AS first_name, r.name.last AS last_name,
       r.location.country AS country, r.email AS email
FROM {_RECORDS}"""

USER_RECORD_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE results IS NULL) AS BIGINT)
         AS failed_responses, CAST(coalesce(sum(coalesce(len(results), 0)), 0) AS BIGINT) AS records
FROM user_responses"""

USERS_PER_COUNTRY_SQL = f"""
SELECT r.location.country AS country, CAST(count(*) AS BIGINT) AS users FROM {_RECORDS} GROUP BY 1"""

USER_SAMPLE_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY response_id, pos) AS INTEGER) AS n, r.name.first AS first_name,
       r.name.last AS last_name
FROM {_RECORDS} ORDER BY response_id, pos LIMIT 5"""

USERS_JSON_TO_CSV_SQL = f"""
SELECT response_id, CAST(pos AS INTEGER) AS pos, r.name.first AS first_name, r.name.last AS last_name,
       r.location.country AS country, r.email AS email
FROM {_RECORDS}
WHERE r.name.first IS NOT NULL AND r.name.last IS NOT NULL AND r.location.country IS NOT NULL
  AND r.email IS NOT NULL"""

DISTINCT_USER_RECORDS_SQL = f"""
SELECT uuid, CAST(count(*) AS BIGINT) AS fetches,
       arg_max(first_name, k) AS first_name, arg_max(last_name, k) AS last_name,
       arg_max(country, k) AS country, arg_max(email, k) AS email
FROM (SELECT u.r.login.uuid AS uuid, u.r.name.first AS first_name, u.r.name.last AS last_name,
             u.r.location.country AS country, u.r.email AS email, (x.fetched_at, u.response_id, -u.pos) AS k
      FROM {_RECORDS} u JOIN user_responses x USING (response_id) WHERE u.r.login.uuid IS NOT NULL)
GROUP BY uuid"""
