"""Typed CSV scans, stage tables and reports."""

from __future__ import annotations

import csv
import io
import random

import pytest

from payrisk.roles import EXPECTED_COLUMNS
from payrisk.sources import files as FS
from payrisk.sources.quoted_csv import read_records


def test_reordered_header_and_quoted_fields(spark, tmp_path):
    # Made-up payment rows for the test, in a column order unlike the usual one.
    cols = list(reversed(EXPECTED_COLUMNS))
    vals = {c: "0" for c in EXPECTED_COLUMNS}
    vals.update(type="DEBIT", amount="12.5", category="Food", nameOrig="C1", nameDest="M1",
                laundering_typology="normal", fraud_probability="nan",
                metadata='"{\'memo\': \'a, b\', \'name\': ""Zed Co""}"')
    text = ",".join(cols) + "\n" + ",".join(vals[c] for c in cols) + "\n"
    path = tmp_path / "raw.csv"
    path.write_text(text)
    df = FS.read_transactions(spark, str(path), include_metadata=True)
    row = df.first()
    assert row["amount"] == 12.5 and row["type"] == "DEBIT"
    assert row["metadata"] == "{'memo': 'a, b', 'name': \"Zed Co\"}"
    assert row["fraud_probability"] is None
    assert "metadata" not in FS.read_transactions(spark, str(path)).columns


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(FS.MissingInputError):
        FS.read_transactions(spark, str(tmp_path / "absent.csv"))
    assert FS.read_report(spark, str(tmp_path), "absent") is None


def test_stage_round_trip_partitioned(spark, tmp_path):
    df = spark.createDataFrame([(1, "train"), (2, "test")], "row_id long, split string")
    FS.write_stage(df, str(tmp_path / "s"), partition_by=["split"])
    back = FS.read_stage(spark, str(tmp_path / "s"))
    assert sorted((r["row_id"], r["split"]) for r in back.collect()) == [(1, "train"), (2, "test")]
    FS.write_report(df, str(tmp_path), "r")
    assert FS.read_report(spark, str(tmp_path), "r").count() == 2


def test_records_with_line_breaks_are_read_by_several_tasks(spark, tmp_path):
    # Made-up records; quoted fields hold commas, quotes and line breaks, one of them over many blocks.
    rng = random.Random(5)
    rows = [[str(i), "".join(rng.choice(['a', '"', ",", "\n", "é", " "]) for _ in range(rng.choice((0, 3, 40)))), "x"] for i in range(400)]
    rows[200][1] = 'long "\n' * 900
    for k in range(2):
        with open(tmp_path / f"{k}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows(rows[k * 100:])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_records(spark, str(tmp_path))
            assert size == "128m" or got.rdd.getNumPartitions() > 10
            found = {(r.file[-5:], r.number): next(csv.reader(io.StringIO(r.record, newline=""))) for r in got.collect()}
            assert found == {(f"{k}.csv", i): r for k in range(2) for i, r in enumerate(rows[k * 100:])}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_import_fails_on_what_it_cannot_load(spark, tmp_path):
    head, row = ",".join(EXPECTED_COLUMNS), ",".join("" for _ in EXPECTED_COLUMNS)
    good, short, wrong = (tmp_path / f"{n}.csv" for n in ("good", "short", "wrong"))
    good.write_text(f"{head},extra\r\n{row},1\r\n{row},2\r\n")
    short.write_text("step,type\n1,a\n")
    wrong.write_text(f"{head}\nmany{row}\n")
    rows = FS.import_export(spark, str(good), str(tmp_path / "out"))
    assert sorted(r.row_id for r in rows.collect()) == [1, 2] and "metadata" not in rows.columns
    assert [r[0] for r in FS.read_report(spark, str(tmp_path / "out"), "unexpected_columns").collect()] == ["extra"]
    with pytest.raises(ValueError):
        FS.import_export(spark, str(short), str(tmp_path / "b"))
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|many"):
        FS.import_export(spark, str(wrong), str(tmp_path / "c"))
    with pytest.raises(FS.MissingInputError):
        FS.import_export(spark, str(tmp_path / "absent.csv"), str(tmp_path / "d"))
