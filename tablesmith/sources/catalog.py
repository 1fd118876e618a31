"""A catalog of published datasets: publish a table under a time-stamped name, list
and search entries, and read a dataset back by its stored name."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.tables import read_if_present

CATALOG_SCHEMA = (
    "dataset_id bigint, name string, description string, size_bytes bigint, created_at timestamp_ntz, uploaded_by string"
)


def stored_name(file_name: str, published_at: dt.datetime) -> str:
    """Publish time as yyyyMMdd_HHmmss, an underscore, then the file name."""
    return f"{published_at.strftime('%Y%m%d_%H%M%S')}_{file_name}"


def dataset_path(root: str, name: str) -> str:
    return os.path.join(root, "datasets", name)


def catalog_path(root: str) -> str:
    return os.path.join(root, "catalog")


def bytes_written(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path``, read from file metadata only."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_if_present(spark, catalog_path(root), CATALOG_SCHEMA)


def publish_dataset(
    df: DataFrame,
    root: str,
    file_name: str,
    description: str | None,
    uploader: str,
    published_at: dt.datetime,
) -> DataFrame:
    """Store ``df`` under its time-stamped name and append its catalog entry.

    An empty description becomes 'Dataset uploaded by <uploader>'. Returns
    the new entry with the input row count.
    """
    spark = df.sparkSession
    name = stored_name(file_name, published_at)
    path = dataset_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    size = bytes_written(spark, path)
    rows = read_dataset(spark, root, name).count()
    desc = description if description else f"Dataset uploaded by {uploader}"
    next_id = read_catalog(spark, root).agg(F.coalesce(F.max("dataset_id"), F.lit(0))).first()[0] + 1
    entry = spark.createDataFrame([(next_id, name, desc, size, published_at, uploader)], CATALOG_SCHEMA)
    entry.write.mode("append").parquet(catalog_path(root))
    return (
        read_catalog(spark, root)
        .filter(F.col("name") == name)
        .select("name", "description", "uploaded_by", "created_at", "size_bytes", F.lit(rows).cast("bigint").alias("row_count"))
    )


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published dataset by its stored name."""
    return spark.read.parquet(dataset_path(root, name))


def search_datasets(catalog: DataFrame, text: str | None = None, limit: int = 50) -> DataFrame:
    """CSV entries, without temporary files, whose name contains ``text`` regardless of case,
    newest first (ties: larger dataset_id first), at most ``limit``.

    The suffix and prefix tests are case-sensitive: 'x.CSV' is left out and
    'TMP_x.csv' stays in. The top-``limit`` sort keeps ``limit`` rows per task.
    """
    cond = F.col("name").endswith(".csv") & ~F.col("name").startswith("tmp_")
    if text:
        cond = cond & F.lower(F.col("name")).contains(text.lower())
    return catalog.filter(cond).orderBy(F.desc("created_at"), F.desc("dataset_id")).limit(limit)
