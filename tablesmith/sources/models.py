"""Fitted models stored as tables, so that rows can be sampled later without the real data.

Each save adds a version. Its tables lie in a folder of their own, and the list of versions
names that folder only once all of them are written, so readers never see half a model.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.learning import MixtureModel
from tablesmith.operators.synth import CopulaModel
from tablesmith.sources.tables import read_if_present

KINDS = {"copula": CopulaModel, "mixture": MixtureModel}
_VERSIONS = "version bigint, kind string, folder string, tables array<string>"


def _versions(root: str, name: str) -> str:
    return os.path.join(root, name, "versions")


def save_model(spark: SparkSession, model: CopulaModel | MixtureModel, root: str, name: str) -> int:
    """Store a model as the next version of ``name`` under ``root`` and return that version."""
    kind = next(k for k, cls in KINDS.items() if isinstance(model, cls))
    folder, frames = uuid.uuid4().hex, model.to_frames(spark)
    for table, df in frames.items():
        df.write.parquet(os.path.join(root, name, folder, table))
    version = (read_if_present(spark, _versions(root, name), _VERSIONS).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(version, kind, folder, sorted(frames))], _VERSIONS).write.mode("append").parquet(_versions(root, name))
    return version


def load_model(spark: SparkSession, root: str, name: str, version: int | None = None) -> CopulaModel | MixtureModel:
    """A stored model, by default the latest version."""
    stored = read_if_present(spark, _versions(root, name), _VERSIONS)
    rows = (stored if version is None else stored.where(F.col("version") == version)).orderBy(F.desc("version"), "folder").limit(1).collect()
    if not rows:
        raise LookupError(f"no stored model {name!r}" + ("" if version is None else f" with version {version}"))
    row = rows[0]
    return KINDS[row["kind"]].from_frames({t: spark.read.parquet(os.path.join(root, name, row["folder"], t)) for t in row["tables"]})
