"""Jobs over ``user_json_lines``: JSON-lines user records, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.json import json_fields
from tally.sources.catalog import load_table, save_table
from tally.sources.tables import read_table
from tally.sources.users import land_users, parse_user_lines
from tally.streaming.batches import run_until_done
from tally.streaming.users import start_user_json_stream
from tally.workspace import new_run_dir, run_database

TABLE = "user_json_lines"

USER_COLUMNS = ["path", "line_no", "name", "sex", "age"]


def user_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line as a user record, or as a corrupt record."""
    return parse_user_lines(read_table(spark, tables_dir, TABLE))


def user_json_corrupt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that are not exactly one JSON object, with their file and
    line number. The job writes good records and quarantined lines to
    separate folders in one pass and returns the quarantine."""
    run = new_run_dir(spark, "user-json-quarantine")
    parsed = user_json_scan(spark, tables_dir)
    land_users(parsed, f"{run}/users")
    schema = parsed.withColumn("outcome", F.lit("good")).schema
    landed = spark.read.schema(schema).parquet(f"{run}/users")
    corrupt = landed.filter(F.col("outcome") == F.lit("corrupt"))
    return corrupt.select("path", "line_no", F.col("corrupt_record").alias("value"))


def user_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the user records hold, with each JSON type of its
    values, the number of records with it, and the first and last file where
    it occurs, to see how the files drift from the declared fields."""
    good = parse_user_lines(read_table(spark, tables_dir, TABLE).withColumn("line", F.col("value")), keep=("path", "line")).where("corrupt_record IS NULL")
    found = good.select("path", F.explode(json_fields(F.col("line"))).alias("found"))
    return found.groupBy(F.col("found.name").alias("field"), F.col("found.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("path").alias("first_path"), F.max("path").alias("last_path")
    )


def users_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the parseable records, typed, into catalog table ``users_by_sex``
    partitioned by ``sex`` (not normalised); fail if the table exists."""
    run = new_run_dir(spark, "users-to-table")
    name = f"{run_database(spark, run)}.users_by_sex"
    good = user_json_scan(spark, tables_dir).filter(F.col("corrupt_record").isNull())
    save_table(good.select(*USER_COLUMNS), name, partition_by=["sex"])
    return load_table(spark, name, USER_COLUMNS)


def user_json_stream_scan(spark: SparkSession, landed_dir: str, run_dir: str) -> DataFrame:
    """Parse the user files landed in ``landed_dir`` (Parquet files of
    ``path``, ``line_no``, ``value``) as a stream into ``run_dir``, and return
    everything parsed so far. A later call resumes with new files only."""
    schema = "path STRING, line_no INT, value STRING"
    landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(landed_dir)
    query = start_user_json_stream(landed, f"{run_dir}/users", f"{run_dir}/checkpoint")
    run_until_done(query)
    schema = "path STRING, line_no INT, name STRING, sex STRING, age INT, corrupt_record STRING"
    return spark.read.schema(schema).parquet(f"{run_dir}/users")


USER_JSON_SCAN_SQL = """
WITH lines AS (
  SELECT path, line_no, value,
         coalesce(json_valid(value) AND regexp_matches(value, '^\\s*\\{'), false) AS ok
  FROM user_json_lines WHERE NOT regexp_full_match(value, '\\s*')),
records AS (
  SELECT path, line_no, value, ok, CASE WHEN ok THEN value ELSE '{}' END AS good FROM lines),
fields AS (
  SELECT *, trim(good ->> '$.age', ' ') AS age_text FROM records)
SELECT path, line_no,
       good ->> '$.name' AS name,
       good ->> '$.sex' AS sex,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
       CASE WHEN NOT ok THEN value END AS corrupt_record
FROM fields
"""

USER_JSON_CORRUPT_LINES_SQL = f"""
SELECT path, line_no, corrupt_record AS value FROM ({USER_JSON_SCAN_SQL}) WHERE corrupt_record IS NOT NULL
"""

USERS_TO_TABLE_SQL = f"""
SELECT path, line_no, name, sex, age FROM ({USER_JSON_SCAN_SQL}) WHERE corrupt_record IS NULL
"""

USER_JSON_FIELDS_SQL = """
WITH found AS (
  SELECT DISTINCT l.rowid_, l.path, f.key AS field,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM (SELECT row_number() OVER () AS rowid_, path, value FROM user_json_lines
        WHERE json_valid(value) AND regexp_matches(value, '^\\s*\\{')) l, json_each(l.value) f)
SELECT field, json_type, count(*) AS records, min(path) AS first_path, max(path) AS last_path
FROM found GROUP BY field, json_type
"""
