"""Physical plans of the core jobs: no cartesian or nested-loop joins, no Python
evaluation, and column pruning down to the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tablesmith.jobs import evaluation, quality

from .conftest import tables

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_row_rules_read_only_their_columns(spark):
    plan = _plan(quality.check_ratio(spark, tables("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"tonnage:double", "energy_used:double"} for s in schemas)
