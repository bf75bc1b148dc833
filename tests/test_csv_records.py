"""CSV files read in splits, against Python's reader of whole files."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import StructType

from rutalake.sources import bronze, csv_records


@pytest.fixture()
def small_splits(spark):
    """Files are cut every 2000 bytes, far within some values."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("2000", "0"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_several_splits(spark, scratch, small_splits, end):
    draw = random.Random(2)
    parts = ["a", "b", '"', ",", "\n", "\r\n", " ", "é", "\\", "x" * 30]
    rows = [["".join(draw.choices(parts, k=draw.randrange(8))) for _ in range(3)] for _ in range(1500)]
    rows.insert(700, ["long\n" * 3000, '"\n",' * 900, ""])
    for name, part in (("a", rows[:900]), ("b", rows[900:])):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([["id", "", "id"], *part])
    records = csv_records.read_records(spark, scratch)
    assert [h.names for h in csv_records.headers(records)] == [("id", "", "id")] * 2
    found = csv_records.parse_records(records, 3).orderBy("file", "number").collect()
    assert [r["values"] for r in found if r["number"] > 1] == rows


def test_records_over_several_blocks_of_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_records, "_BLOCK_BITS", 2)
    rows = [[str(i), "line\n" * (i % 11), 'a "b", c'] for i in range(300)]
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows([["id", "text", "x"], *rows])
    found = csv_records.parse_records(csv_records.read_records(spark, scratch), 3).orderBy("number").collect()
    assert [r["values"] for r in found][1:] == rows


def test_typed_columns_by_name(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('﻿n,text,other\n\n1,"two\nlines",x\nmany,,\n2.5,"",y,surplus\n7\n')
    with open(f"{scratch}/b.csv", "w") as file:
        file.write("text\nonly text\n")
    found = bronze.read_csv(spark, scratch, StructType.fromDDL("text string, n double, absent int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("two\nlines", 1.0, None), (None, None, None), ("", 2.5, None), (None, 7.0, None), ("only text", None, None)], key=str)


def test_files_land_as_they_are(spark, scratch, small_splits):
    rows = "".join(f'{i},"a ""b""\n{i}", padded ,,{"surplus" if i % 7 == 0 else ""}\n' for i in range(500))
    with open(f"{scratch}/notes.csv", "w") as file:
        file.write("id,id,,x\n" + rows)
    with open(f"{scratch}/none.csv", "w") as file:
        file.write("only,a header\n")
    report = bronze.land_files(spark, scratch, f"{scratch}/bronze", ["notes", "none", "absent"])
    assert report == [("notes", True, 500), ("none", True, 0), ("absent", False, 0)]
    landed = csv_records.read_records(spark, bronze.table_folder(f"{scratch}/bronze", "notes"))
    assert {h.record for h in csv_records.headers(landed)} == {"id,id,,x"}
    assert sorted(r.record + "\n" for r in landed.where("number > 1").collect()) == sorted(
        f'{i},"a ""b""\n{i}", padded ,,{"surplus" if i % 7 == 0 else ""}\n' for i in range(500))
    first = bronze.read_by_header(spark, bronze.table_folder(f"{scratch}/bronze", "notes"), ["x", "id"]).where("id = 7").first()
    assert tuple(first) == (None, "7")


def test_large_files_are_cut_into_records_by_many_tasks(spark, scratch, small_splits, monkeypatch):
    monkeypatch.setattr(bronze, "LARGE_FILE", 1000)
    rows = [(str(i), "" if i % 3 else None, "two\nlines") for i in range(600)]
    for name, head, part in (("a", "id,empty,text", rows[:590]), ("b", "id,empty,text", rows[590:])):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(head + "\n" + "".join(f'{i},{"" if e is None else chr(34) * 2},"{t}"\n' for i, e, t in part))
    found = bronze.read_by_header(spark, scratch, ["text", "id", "absent", "empty"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((t, i, None, e) for i, e, t in rows), key=str)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan text")
