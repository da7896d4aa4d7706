"""Reads and lands tables that are delivered as CSV files, strictly: no value is lost, changed or guessed.

Spark's own CSV reader changes line breaks inside texts, accepts text after a closing quote, and takes a quote that never closes
for the rest of the file.  This one splits each file into texts by the plain rules of the format, and Spark casts them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.sources.landing import land_feed, with_lineage
from tripyard.sources.tables import SchemaMismatch

LINEAGE = ("_load_id", "_source_file", "_loaded_at")
RECORDS_PER_BATCH = 10_000

# A field in quotes, or one without any, and what ends it.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\r\n]*+))(,|\r?\n|\Z)')

# How a value of each type is written.  What else Spark's casts accept, such as outer spaces or "1d", is an error here.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PATTERNS = {
    T.IntegerType: r"^[+-]?[0-9]+$", T.LongType: r"^[+-]?[0-9]+$", T.DoubleType: _NUMBER, T.DecimalType: _NUMBER,
    T.BooleanType: r"^(?i:true|false)$", T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$",
}


def records(text: str) -> Iterator[tuple[int, list[str | None]]]:
    """The line on which each record starts, and its fields: NULL where nothing stands, an empty text where quotes do."""
    at, line, fields, start = 0, 1, [], 1
    while at < len(text) or fields:
        field = _FIELD.match(text, at)
        if not field:
            raise ValueError(f"line {line}: quotes do not pair up, or text stands beside them")
        quoted, plain, end = field.groups()
        fields.append(quoted.replace('""', '"') if quoted is not None else plain or None)
        line += field[0].count("\n")
        at = field.end()
        if end != ",":
            yield start, fields
            fields, start = [], line


def _split_files(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(file: str, rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                                               pa.array([r[1] for r in rows], pa.list_(pa.string()))], names=["file", "line", "fields"])

        for b in batches:
            for file, content in zip(b.column(0).to_pylist(), b.column(1)):
                found = records(str(content.as_buffer().to_pybytes(), "utf-8-sig"))
                try:
                    head = next(found, (1, []))[1]
                    if head != names:
                        missing, further = [n for n in names if n not in head], [h for h in head if h not in names]
                        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {further}, in the order {head}")
                    rows = []
                    for line, fields in found:
                        if len(fields) != len(names):
                            raise ValueError(f"line {line}: {len(fields)} fields instead of {len(names)}")
                        rows.append((line, fields))
                        if len(rows) == RECORDS_PER_BATCH:
                            yield batch(file, rows)
                            rows = []
                    yield batch(file, rows)
                except ValueError as e:
                    raise type(e)(f"{file}: {e}") from None

    return run


def _typed(field: T.StructField, text: F.Column) -> F.Column:
    """The text as the declared type; one that does not fit fails the job, which names file and line."""
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    fits = text.rlike(_PATTERNS[type(field.dataType)]) & value.isNotNull()
    if isinstance(field.dataType, T.DecimalType):  # a cast alone would round
        fits &= value == text.try_cast(T.DecimalType(38, 18))
    if isinstance(field.dataType, T.DoubleType):
        fits &= F.abs(value) < float("inf")
    problem = F.concat("file", F.lit(", line "), F.col("line").cast("string"), F.lit(f": {field.name} is no {field.dataType.simpleString()}: "), text)
    return F.when(fits, value).when(text.isNotNull(), F.raise_error(problem).cast(field.dataType)).alias(field.name)


def _require_content(spark: SparkSession, path: str) -> None:
    """Fails where there is no file, or one without even a header, which Spark would pass over."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(location)
    files = [f for f in found if f.isFile() and f.getPath().getName()[0] not in "._"]
    if not files:
        raise FileNotFoundError(f"no files at {path}")
    for f in files:
        if not f.getLen():
            raise SchemaMismatch(f"{f.getPath().getName()}: empty file, missing columns")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of the CSV file or folder at ``path`` with their declared types and their ``_source_file``.

    Files are UTF-8 with a header line.  A text may stand in double quotes, which it doubles where it has some itself, and may then hold
    commas and line breaks.  An empty field is NULL, a quoted empty one an empty text.  Lineage columns of ``schema`` are not
    expected in the file.  Reading fails on a file with another header, on a record with more or fewer fields, and on a value
    that does not fit its type.  A file is read by one task, so a large delivery should come in many files.
    """
    fields = [f for f in schema.fields if f.name not in LINEAGE]
    _require_content(spark, path)
    files = spark.read.format("binaryFile").load(path)
    texts = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(_split_files([f.name for f in fields]), "file string, line long, fields array<string>")
    return texts.select(*[_typed(f, F.col("fields")[i]) for i, f in enumerate(fields)], F.col("file").alias("_source_file"))


def land_csv(spark: SparkSession, path: str, schema: T.StructType, target: str, load_id: str) -> DataFrame:
    """Lands the CSV delivery at ``path`` as the table ``target`` with its lineage, and returns the landed rows.

    All records are read and checked before an earlier landing is replaced.
    """
    checked = f"{target.rstrip('/')}__staging/{load_id}"
    with_lineage(read_csv(spark, path, schema), load_id).write.mode("overwrite").parquet(checked)
    land_feed(spark.read.parquet(checked), target)
    return spark.read.parquet(target)
