"""File sources and sinks: guarded CSV upload, CSV and JSON export with a metadata
record, and SQL text dumps.

Writers keep text exactly: no trimming of blanks, quotes doubled inside
quoted fields, timestamps to the microsecond and nulls written explicitly.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect used for both writing and reading: header row, '"' quoting with
# doubled inner quotes, blanks kept, empty unquoted field = null, microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

#: Column that takes the text of rows that do not fit the header.
_BROKEN = "_broken_row"

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


class RejectedUpload(ValueError):
    """An uploaded file that cannot be used: empty, malformed, too narrow or too short."""


def write_csv(df: DataFrame, path: str) -> str:
    """CSV files with a header line and no row-number column."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written in this module's dialect; without a schema, types are inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").option("preferDate", "true").csv(path)


def read_upload(spark: SparkSession, path: str, min_rows: int = 5, min_cols: int = 2, types: T.StructType | None = None) -> DataFrame:
    """A UTF-8 CSV upload with a header row, or ``RejectedUpload``.

    Rejects a file that is empty, cannot be parsed to its end, has fewer than ``min_cols``
    columns or fewer than ``min_rows`` data rows. Text stays exactly as in the file; empty
    fields become null. With ``types``, every column is read as text, to be typed by
    ``split_by_types``; otherwise types are inferred. Quoted fields may hold line breaks, so
    one file is read by one task: a large upload should come as several files.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    names = reader.csv(path).columns
    if len(names) < min_cols:
        raise RejectedUpload(f"{len(names)} columns, at least {min_cols} needed")
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    every_field = F.max(F.xxhash64(*[F.col(f"`{n}`") for n in names]))  # else Spark parses only what a count needs
    read = reader.schema(T.StructType([*text, T.StructField(_BROKEN, T.StringType())])).csv(path)
    found = read.agg(F.count("*").alias("rows"), F.count(_BROKEN).alias("broken"), every_field).first()
    if found["broken"]:
        raise RejectedUpload(f"{found['broken']} rows do not have the header's {len(names)} fields")
    if found["rows"] < min_rows:
        raise RejectedUpload(f"{found['rows']} data rows, at least {min_rows} needed")
    return read_csv(spark, path, text if types is not None else None)


def split_by_types(df: DataFrame, types: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows whose fields fit their types, the other rows as text with ``bad_columns``).

    Columns that ``types`` does not name stay text.
    """
    kinds = {f.name: f.dataType for f in types if not isinstance(f.dataType, T.StringType)}
    typed = {c: F.col(f"`{c}`").try_cast(kinds[c]) for c in df.columns if c in kinds}
    bad = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNotNull() & v.isNull(), c) for c, v in typed.items()]).cast("array<string>"))
    fits = F.size(bad) == 0
    return df.where(fits).select(*[typed.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns]), df.where(~fits).withColumn("bad_columns", bad)


def ingest_upload(spark: SparkSession, path: str, target: str, min_rows: int = 5, min_cols: int = 2, types: T.StructType | None = None) -> DataFrame:
    """Validate an upload and store the accepted rows as a Parquet table at ``target``.

    The file is read to its end before anything is written, so a rejected one leaves no
    trace and a corrected one can be loaded to the same place. With ``types``, rows with a
    field that does not fit go to ``<target>_quarantine``. Returns the stored table.
    """
    df = read_upload(spark, path, min_rows, min_cols, types)
    if types is not None:
        df, unfit = split_by_types(df, types)
        unfit.write.parquet(f"{target}_quarantine")
    df.write.parquet(target)
    return spark.read.parquet(target)


def write_json(df: DataFrame, path: str, exported_at: dt.datetime | None = None) -> dict:
    """JSON Lines records with every field present (nulls written as null), plus a
    metadata record in ``<path>/_export_metadata``: export time, row count, column count
    and each column's type. Returns the metadata."""
    spark = df.sparkSession
    records = os.path.join(path, "records")
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(records)
    rows = spark.read.schema(df.schema).options(**JSON_OPTIONS).json(records).count()
    meta = {
        "exported_at": (exported_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).isoformat(),
        "row_count": rows,
        "column_count": len(df.columns),
        "column_types": {f.name: f.dataType.simpleString() for f in df.schema.fields},
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(path, "_export_metadata")
    )
    return meta


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(os.path.join(path, "records"))


# SQL types of the dump by Spark type.
SQL_TYPES = {
    "bigint": "INTEGER",
    "int": "INTEGER",
    "smallint": "INTEGER",
    "tinyint": "INTEGER",
    "double": "REAL",
    "float": "REAL",
    "string": "TEXT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "date": "TIMESTAMP",
}


def _quote_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    c = F.col(name)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = c.cast("string")
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        text = F.when(F.isnan(c), F.lit("'NaN'")).otherwise(c.cast("string"))
    elif isinstance(t, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        ts = c.cast("timestamp_ntz")
        frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
        body = F.concat(
            F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit(""))
        )
        text = F.concat(F.lit("'"), body, F.lit("'"))
    else:
        text = F.concat(F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def create_table_statement(df: DataFrame, table: str) -> str:
    cols = ", ".join(f"{_quote_ident(f.name)} {SQL_TYPES.get(f.dataType.simpleString(), 'TEXT')}" for f in df.schema.fields)
    return f"CREATE TABLE {_quote_ident(table)} ({cols});"


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    """One INSERT statement per row, built in a single projection."""
    values = F.concat_ws(", ", *[_sql_literal(df, c) for c in df.columns])
    return df.select(F.concat(F.lit(f"INSERT INTO {_quote_ident(table)} VALUES ("), values, F.lit(");")).alias("statement"))


def sql_dump(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``<path>/create.sql`` (one CREATE TABLE) and ``<path>/inserts`` (one INSERT per
    row, as text files); return (kind, statement) rows."""
    spark = df.sparkSession
    create = create_table_statement(df, table)
    spark.createDataFrame([(create,)], "value string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(path, "create.sql")
    )
    inserts = insert_statements(df, table)
    inserts.select(F.col("statement").alias("value")).write.mode("errorifexists").text(os.path.join(path, "inserts"))
    head = spark.createDataFrame([("create", create)], "kind string, statement string")
    return head.unionByName(inserts.select(F.lit("insert").alias("kind"), "statement"))
