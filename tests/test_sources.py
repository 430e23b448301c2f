"""Raw tables are read with their declared schemas; other layouts are rejected."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketvault.plans import jobs
from basketvault.sources.readers import SchemaMismatch, read_source
from fixture_tables import golden_tables, write_tables


def test_wrong_type_is_rejected(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "raw"), {k: v for k, v in golden_tables().items() if k != "products"})
    # A made-up products file whose id is text instead of an integer.
    pq.write_table(pa.table({"product_id": ["10"], "product_name": ["apple"], "aisle_id": [1], "department_id": [1]}),
                   os.path.join(folder, "products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "products")
    with pytest.raises(SchemaMismatch):
        jobs.validate_sources(spark, folder)


def test_renamed_column_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "raw")
    os.makedirs(folder)
    pq.write_table(pa.table({"aisle_id": pa.array([1], pa.int64()), "aisle_name": ["fruit"]}),
                   os.path.join(folder, "aisles.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "aisles")


def test_zone_less_timestamps_are_accepted(spark, sf0001):
    df = read_source(spark, sf0001, "product_updates")
    assert dict(df.dtypes)["received_at"] == "timestamp"


def test_a_second_file_with_another_column_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "aisles.parquet")
    spark.createDataFrame([(1, "fruit")], "aisle_id long, aisle string").write.parquet(folder)
    other = spark.createDataFrame([(2, "bread")], "aisle_id long, aisle_name string")
    other.write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "aisles")


def test_a_file_that_lacks_a_column_is_rejected(spark, tmp_path):
    """Merged schemas hide it: the other file has all columns."""
    folder = tmp_path / "aisles.parquet"
    folder.mkdir()
    pq.write_table(pa.table({"aisle_id": [1], "aisle": ["a"]}), folder / "part-0.parquet")
    read_source(spark, str(tmp_path), "aisles")
    pq.write_table(pa.table({"aisle_id": [2]}), folder / "part-1.parquet")
    with pytest.raises(SchemaMismatch, match="lacks"):
        read_source(spark, str(tmp_path), "aisles")
