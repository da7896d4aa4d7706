"""Reading source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns do not match the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def validate_schema(found, declared, name: str, exact: bool = False) -> None:
    """Reject a source that lacks a declared column or has it in another type.

    Columns are compared by name, so a reordered file is still accepted.  With
    ``exact``, columns that are not declared are rejected too.
    """
    found_types = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = found_types.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if exact:
        expected = {f.name.lower() for f in declared.fields}
        problems += [f"unexpected column {f.name}" for f in found.fields if f.name.lower() not in expected]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one source table with its declared schema.

    With ``validate`` the file footer schema is compared with the declaration
    first (metadata only, no data is scanned).
    """
    declared = SOURCE_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        validate_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def require_files(path: str) -> None:
    """Fail when a local feed location holds no files (remote paths are left to Spark)."""
    if "://" in path and not path.startswith("file:"):
        return
    local = path[len("file:"):] if path.startswith("file:") else path
    if not os.path.exists(local):
        raise FileNotFoundError(f"no files at {path}")
    if os.path.isdir(local):
        entries = [e for e in os.listdir(local) if not e.startswith((".", "_"))]
        if not entries:
            raise FileNotFoundError(f"no files at {path}")


def source_files(spark: SparkSession, data_dir: str) -> tuple:
    """Path, size and time of every source file and table folder in ``data_dir``; it changes whenever a source does."""
    jvm, found = spark.sparkContext._jvm, []
    for pattern in ("*.parquet", "*.parquet/*"):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{pattern}")
        for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or ():
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
