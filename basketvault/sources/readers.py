"""Reading raw tables with their declared schemas.

A file whose column names or types differ from the declaration is rejected before any row is
read: only the Parquet footer is inspected. Zone-less timestamps are accepted for declared
timestamps and read in the session time zone.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketvault.sources.schemas import SOURCE_SCHEMAS


# Footers read at the same time.
FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """A raw file does not carry the declared columns and types."""


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatch(f"{name}: columns {[n for n, _ in got]} differ from {[n for n, _ in want]}")
    for (col, found_type), (_, declared_type) in zip(got, want):
        if not _same_type(found_type, declared_type):
            raise SchemaMismatch(f"{name}.{col}: type {found_type.simpleString()} is not {declared_type.simpleString()}")


def _file_columns(spark: SparkSession, file: str) -> list[str]:
    """The column names in the footer of one Parquet file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return [field.getName() for field in reader.getFooter().getFileMetaData().getSchema().getFields()]
    finally:
        reader.close()


def check_files(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every file under ``path`` has exactly the declared columns."""
    # Merging reads the footers of all files, in parallel: one file with other columns or types is enough.
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except PySparkException as error:
        if "MERGE" not in (error.getCondition() or ""):
            raise
        raise SchemaMismatch(f"{name}: its files disagree about a column's type") from error
    check_schema(merged.schema, declared, name)
    # A column that only some files have is merged in silence, so each file is asked for its own.
    files = merged.inputFiles()
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        for file, columns in zip(files, pool.map(lambda f: _file_columns(spark, f), files if len(files) > 1 else []), strict=False):
            if lacking := set(declared.fieldNames()) - set(columns):
                raise SchemaMismatch(f"{name}: {file} lacks {sorted(lacking)}")


def read_source(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema, rejecting other layouts."""
    declared = schema or SOURCE_SCHEMAS[name]
    path = table_path(source_dir, name)
    check_files(spark, path, declared, name)
    return spark.read.schema(declared).parquet(path)
