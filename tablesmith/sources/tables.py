"""Reading stored tables and resolving the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_COL = "_file"
POS_COL = "_pos"
CONTENT_COL = "_content"
COPY_COL = "_copy"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_glob(root: str, name: str) -> str:
    """A glob naming one stored table's file, usable as a file-stream source."""
    return os.path.join(root, f"{name}[.]parquet")


def read_table(spark: SparkSession, root: str, name: str, position: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    With ``position=True`` two extra columns give each row's stored position: ``_file``
    (the file's path) and ``_pos`` (row index inside that file). Together they order rows as
    stored. They change with the layout of the files, so draws use ``content_key`` or
    ``number_rows`` instead.
    """
    df = spark.read.parquet(table_path(root, name))
    if position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.row_index").alias(POS_COL),
        )
    return df


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def content_key(df: DataFrame) -> list[Column]:
    """A key for keyed draws that depends on a row's values only, not on where it is stored. Copies share it."""
    columns = [c for c in df.columns if c not in (FILE_COL, POS_COL, CONTENT_COL, COPY_COL)]
    nulls = [F.when(F.col(c).isNull(), i) for i, c in enumerate(columns)]
    return [F.xxhash64(F.concat_ws(",", *[n.cast("string") for n in nulls]), *columns)]


def number_rows(df: DataFrame) -> DataFrame:
    """Add ``_content``, a hash of the row's values, and ``_copy``, its number among equal rows.

    Together they tell all rows apart, and any storage of the same rows gives the same keys.
    """
    df = df.withColumn(CONTENT_COL, content_key(df)[0])
    return df.withColumn(COPY_COL, F.row_number().over(Window.partitionBy(CONTENT_COL).orderBy(CONTENT_COL)))


def output_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    since there the one machine is the whole cluster; on a cluster a job that
    writes refuses to run rather than fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesmith-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder (see ``output_root``)."""
    if not spark.sparkContext.getCheckpointDir():
        root = output_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared output root."""
    return os.path.join(output_root(spark), "tablesmith", job, uuid.uuid4().hex)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return it as stored."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
