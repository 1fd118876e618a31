"""File sinks and sources: exact round trips of awkward text, SQL dumps that parse
back, guarded uploads, and the dataset catalog."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from tablesmith.plans.templates import MINING
from tablesmith.sources import catalog as cat
from tablesmith.sources import files

SCHEMA = "id bigint, s string, flag boolean, ts timestamp_ntz, x double"
# Made-up text for the test: quotes, commas, line breaks, padding, non-ASCII.
AWKWARD = [
    (1, 'say "hi", then leave', True, dt.datetime(2025, 1, 1, 0, 0, 0, 123456), 1.5),
    (2, "two\nlines\r\nand more", False, dt.datetime(2025, 6, 30, 23, 59, 59), None),
    (3, "  padded  ", None, None, -0.25),
    (4, "naïve café – ümlaut 中文", True, dt.datetime(2026, 12, 31, 12, 0, 0, 1), 1e7),
    (5, None, False, dt.datetime(2025, 2, 2), 2.0),
    (6, "it's", True, dt.datetime(2025, 2, 3), 3.0),
]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="files-")


def test_csv_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = files.write_csv(df.coalesce(2), os.path.join(_fresh(), "out"))
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_round_trip_and_metadata(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(_fresh(), "out")
    meta = files.write_json(df, path)
    assert meta["row_count"] == 6 and meta["column_count"] == 5 and meta["column_types"]["ts"] == "timestamp_ntz"
    back = files.read_json_records(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    raw = spark.read.text(os.path.join(path, "records")).collect()
    assert any('"flag":null' in r[0] for r in raw)


def test_sql_dump_parses_back(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    rows = files.sql_dump(df, "synthetic_data", os.path.join(_fresh(), "dump")).collect()
    assert [r["kind"] for r in rows].count("create") == 1 and len(rows) == 7
    con = duckdb.connect()
    for r in sorted(rows, key=lambda r: r["kind"] != "create"):
        con.execute(r["statement"])
    got = sorted(con.execute('SELECT * FROM "synthetic_data"').fetchall(), key=lambda r: r[0])
    want = sorted(df.collect(), key=lambda r: r[0])
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and g[2] == w[2] and g[3] == w[3]
        assert (g[4] is None and w[4] is None) or g[4] == pytest.approx(w[4])


def test_upload_guards(spark):
    root = _fresh()
    empty = os.path.join(root, "empty.csv")
    open(empty, "w").close()
    narrow = os.path.join(root, "narrow.csv")
    with open(narrow, "w") as f:
        f.write("a\n1\n2\n3\n4\n5\n6\n")
    short = os.path.join(root, "short.csv")
    with open(short, "w") as f:
        f.write("a,b\n1,2\n3,4\n")
    for path in (empty, narrow, short):
        with pytest.raises(files.RejectedUpload):
            files.ingest_upload(spark, path, os.path.join(root, "t_" + os.path.basename(path)))
        assert not os.path.exists(os.path.join(root, "t_" + os.path.basename(path)))
    good = os.path.join(root, "good.csv")
    with open(good, "w") as f:
        f.write('m,v\n" M1",1.5\n"a,b",2\nx,\ny,4\nz,5\n')
    out = files.ingest_upload(spark, good, os.path.join(root, "t_good"))
    assert out.count() == 5 and out.filter("m = ' M1'").count() == 1 and out.filter("v IS NULL").count() == 1


def test_publish_and_search(spark):
    store = _fresh()
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    when = dt.datetime(2026, 3, 4, 5, 6, 7)
    entry = cat.publish_dataset(df, store, "upload.csv", "", "ana", when).first()
    assert entry["name"] == "20260304_050607_upload.csv" and entry["description"] == "Dataset uploaded by ana"
    assert entry["size_bytes"] > 0 and entry["row_count"] == 6
    assert cat.read_dataset(spark, store, entry["name"]).count() == 6
    catalog = spark.createDataFrame(
        [
            (1, "ore_a.csv", None, 1, dt.datetime(2025, 1, 1), None),
            (2, "tmp_ore.csv", None, 1, dt.datetime(2025, 1, 2), None),
            (3, "TMP_ORE.csv", None, 1, dt.datetime(2025, 1, 2), None),
            (4, "ore.CSV", None, 1, dt.datetime(2025, 1, 3), None),
            (5, "Core.csv", None, 1, dt.datetime(2025, 1, 2), None),
        ],
        cat.CATALOG_SCHEMA,
    )
    ids = [r["dataset_id"] for r in cat.search_datasets(catalog, "ORE", 50).collect()]
    assert ids == [5, 3, 1]


def test_typed_upload_and_retry_after_a_malformed_file(spark):
    """The files are made up: one has a broken row near its end, the other is its correction."""
    root = _fresh()
    upload, target = os.path.join(root, "upload.csv"), os.path.join(root, "table")
    rows = ["mine_id,date,tonnage", '007,2025-01-01,12', '" 8",2025-01-02,', *[f"{i},2025-02-01,{i}" for i in range(300)]]
    with open(upload, "w") as f:
        f.write("\n".join([*rows, "9,2025-03-01,1,surplus,fields", "10,2025-03-01,1"]))
    with pytest.raises(files.RejectedUpload):
        files.ingest_upload(spark, upload, target, types=MINING.schema)
    assert os.listdir(root) == ["upload.csv"]
    with open(upload, "w") as f:
        f.write("\n".join([*rows, "9,2025-03-01,many"]))
    out = files.ingest_upload(spark, upload, target, types=MINING.schema)
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "date", "double"]
    assert out.count() == 302 and out.where("mine_id = '007' and tonnage = 12").count() == 1
    unfit = spark.read.parquet(target + "_quarantine").collect()
    assert [(r.mine_id, r.tonnage, r.bad_columns) for r in unfit] == [("9", "many", ["tonnage"])]


def test_a_damaged_catalog_is_an_error_and_an_absent_one_is_empty(spark):
    root = _fresh()
    assert cat.read_catalog(spark, root).count() == 0
    os.makedirs(cat.catalog_path(root))
    with open(os.path.join(cat.catalog_path(root), "part-0.parquet"), "w") as f:
        f.write("made-up content that is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        cat.read_catalog(spark, root).collect()
