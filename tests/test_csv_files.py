"""CSV files land without a changed value, and files that break the rules do not land.  All contents are made up."""

from __future__ import annotations

import csv
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tripyard.sources.csv_files import land_csv, read_csv, records

FIELDS = {"id": T.IntegerType(), "name": T.StringType(), "note": T.StringType(), "price": T.DecimalType(10, 2), "size": T.DoubleType(),
          "big": T.LongType(), "open": T.BooleanType(), "day": T.DateType(), "at": T.TimestampNTZType()}
SCHEMA = T.StructType([T.StructField(n, t) for n, t in FIELDS.items()] + [T.StructField("_load_id", T.StringType())])
HEAD = ",".join(FIELDS)


def read(spark, folder, text, encoding="utf-8"):
    (folder / "zone master%20é.csv").write_bytes(text.encode(encoding))
    return read_csv(spark, str(folder), SCHEMA)


def test_values_come_back_as_they_were(spark, tmp_path):
    texts = ["N/A", "", None, "null", " outer ", 'say ""', '"', "a,b", "line\nbreak", "line\r\nbreak", "\r", "\\", '\\"', "\\n", "\x00", "#x", "é \U0001f695﻿", "'", "\t"]
    rows = [(i, t, texts[-i], Decimal("-12345678.90"), 0.1 + i / 3, 2**62 + i, i % 2 == 0, dt.date(1999, 2, 28), dt.datetime(2024, 1, 2, 3, 4, 5, i))
            for i, t in enumerate(texts)] + [(None,) * 9, (-1, "x" * 100_000, "", Decimal("0.00"), 1e-300, -1, False, dt.date(9999, 12, 31), dt.datetime(1900, 1, 1))]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
    for end in ("\n", "\r\n"):
        for last in ("", end):
            found = read(spark, tmp_path, end.join([HEAD, *(",".join(map(quote, r)) for r in rows)]) + last).collect()
            assert [tuple(r)[:-1] for r in found] == rows
            assert {r["_source_file"] for r in found} == {"zone master%20é.csv"}


def test_agrees_with_another_reader(tmp_path):
    r = random.Random(3)
    rows = [["".join(r.choice('ab,"\n\r \\é') for _ in range(r.randrange(8))) for _ in range(4)] for _ in range(3000)]
    with open(tmp_path / "x.csv", "w", newline="") as f:
        csv.writer(f).writerows(rows)
    text = (tmp_path / "x.csv").read_bytes().decode()
    assert [[v or "" for v in fields] for _, fields in records(text)] == rows


GOOD = "1,a,b,1.5,2,3,true,2024-01-01,2024-01-01 00:00:00\n"


@pytest.mark.parametrize("text, problem", [
    ("", "missing columns"), (HEAD.replace("note,", "") + "\n", "missing columns .'note'"), (HEAD + ",tip\n", "unexpected columns .'tip'"),
    (HEAD.replace("id,name", "name,id") + "\n", "in the order"), (f"{HEAD}\n{GOOD}1,a\n", "line 3: 2 fields"), (f"{HEAD}\n{GOOD[:-1]},\n", "line 2: 10 fields"),
    (f'{HEAD}\n{GOOD}1,"a\n', "line 3: quotes"), (f'{HEAD}\n1,"a"b\n', "line 2: quotes"), (f"{HEAD}\n\n{GOOD}", "line 2: 1 fields"),
    *((f"{HEAD}\n{GOOD}{GOOD.replace(old, new, 1)}", f"line 3: {name} is no") for old, new, name in [
        ("1,a", "1.0,a", "id"), ("1,a", " 1,a", "id"), ("1,a", "3000000000,a", "id"), ("1.5", "1.555", "price"), ("1.5", "123456789.00", "price"), (",2,", ",2d,", "size"),
        (",2,", ",1e999,", "size"), (",3,", ',"",', "big"), ("true", "yes", "open"), ("2024-01-01,", "2024-02-30,", "day"), ("2024-01-01,", "2024-1-1,", "day"),
        ("00:00:00", "25:00:00", "at")]),
])
def test_rejects_what_does_not_fit(spark, tmp_path, text, problem):
    with pytest.raises(Exception, match=problem):
        read(spark, tmp_path, text).collect()


def test_a_failed_delivery_leaves_the_landed_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    file, target = tmp_path / "in" / "x.csv", str(tmp_path / "landed")
    file.write_text(f"{HEAD}\n{GOOD}")
    landed = land_csv(spark, str(file), SCHEMA, target, "load-1").collect()
    assert [(r["id"], r["_load_id"], r["_source_file"], r["_loaded_at"] is not None) for r in landed] == [(1, "load-1", "x.csv", True)]
    file.write_text(f"{HEAD}\n{GOOD}{GOOD}oops\n")
    with pytest.raises(Exception, match="x.csv: line 4: 1 fields"):
        land_csv(spark, str(file), SCHEMA, target, "load-2")
    assert spark.read.parquet(target).collect() == landed
