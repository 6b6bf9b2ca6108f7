"""Landed tables, one Parquet dataset per table under a root folder.

Each job names the table it reads; the columns it needs are selected right
after the scan so Parquet reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables, as the jobs expect them.
TABLE_SCHEMAS = {
    "user_responses": (
        "response_id BIGINT, fetched_at TIMESTAMP, endpoint STRING, "
        "status_code INT, body STRING"),
    "payment_files": (
        "file_id BIGINT, partner_code STRING, logical_date DATE, path STRING, "
        "arrived_at TIMESTAMP, size_bytes BIGINT"),
    "payment_lines": "file_id BIGINT, line_no INT, line STRING",
    "application_local": (
        "id BIGINT, code_gender STRING, flag_own_car STRING, flag_own_realty STRING, "
        "amt_income_total DOUBLE, name_income_type STRING, days_birth BIGINT, "
        "occupation_type STRING"),
    "application_remote": (
        "id BIGINT, code_gender STRING, flag_own_car STRING, flag_own_realty STRING, "
        "amt_income_total DOUBLE, name_income_type STRING, days_birth BIGINT, "
        "occupation_type STRING"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landed_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of landed table ``name`` at ``path`` as a stream, oldest
    first; all that has landed is one batch unless ``files_per_batch`` is given."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, last = path.rstrip("/").rsplit("/", 1)
    # As a pattern, the path may name one file as well as a folder.
    return reader.parquet(f"{folder}/{{{last}}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
