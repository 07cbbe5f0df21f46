"""Readers for the grid tables, each with a declared schema.

Declaring the schema means a reader never infers types from the data, and a
file whose columns drift fails loudly instead of changing the plan. The
marks reader is also usable as a stream source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKS_SCHEMA = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("c", T.LongType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("marked_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

BOARDS_SCHEMA = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("board_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("passes", T.IntegerType()),
        T.StructField("r_min", T.LongType()),
        T.StructField("r_max", T.LongType()),
        T.StructField("c_min", T.LongType()),
        T.StructField("c_max", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("keep_lo", T.IntegerType()),
        T.StructField("keep_hi", T.IntegerType()),
        T.StructField("fill_lo", T.IntegerType()),
        T.StructField("fill_hi", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("c", T.LongType()),
        T.StructField("drawn_by", T.StringType()),
        T.StructField("drawn_at", T.TimestampNTZType()),
    ]
)

WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("r_lo", T.LongType()),
        T.StructField("r_hi", T.LongType()),
        T.StructField("c_lo", T.LongType()),
        T.StructField("c_hi", T.LongType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "marks": MARKS_SCHEMA,
    "boards": BOARDS_SCHEMA,
    "cell_rules": RULES_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "windows": WINDOWS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_marks_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Marks as a stream: every Parquet file that arrives in ``folder``.

    Files are taken in arrival order; ``files_per_batch`` bounds the size of
    one micro-batch.
    """
    reader = spark.readStream.schema(MARKS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
