"""Streams give the batch results however the rows are split into micro-batches, and a
restarted stream adds nothing."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketvault.plans import jobs
from basketvault.plans import reference_sql
from basketvault.plans.model import VAULT
from basketvault.plans.workspace import fresh_warehouse
from basketvault.streaming import streams
from oracle import compare

LINES = pa.schema([(c, pa.int64()) for c in streams.LINE_COLUMNS])


@pytest.fixture(scope="module")
def split_dir(sf0001, tmp_path_factory):
    """The small data set with each streamed table cut into three files, so the streams see
    several micro-batches; the line files also repeat some rows across files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, name), os.path.join(folder, name))
    for name in ("order_products_prior", "order_products_train", "order_updates"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        n = table.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        pq.write_table(table.slice(0, cuts[1]), os.path.join(folder, f"{name}.parquet"))
        for i in (1, 2):
            start = max(0, cuts[i] - (5 if name != "order_updates" else 0))
            pq.write_table(table.slice(start, cuts[i + 1] - start), os.path.join(folder, f"{name}-part{i}.parquet"))
    return folder


def test_product_counters_match_batch(spark, sf0001, split_dir):
    got = jobs.stream_product_reorder_counts(spark, split_dir)
    sql = reference_sql.STREAM_PRODUCT_REORDER_COUNTS_SQL
    # The split copy repeats a few lines across files: compare with the same rows in DuckDB.
    union = sql.replace(
        "SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train",
        "SELECT * FROM read_parquet(['{d}/order_products_prior.parquet', '{d}/order_products_prior-part1.parquet', "
        "'{d}/order_products_prior-part2.parquet', '{d}/order_products_train.parquet', "
        "'{d}/order_products_train-part1.parquet', '{d}/order_products_train-part2.parquet'])".format(d=split_dir),
    )
    assert compare(got, split_dir, union) == []


def test_order_overview_matches_batch(spark, sf0001, split_dir):
    warehouse = fresh_warehouse(spark, "overview-test")
    streams.order_overview_stream(warehouse, split_dir, files_per_trigger=1)
    assert len(warehouse.part_paths("order_overview_log")) > 1
    assert compare(streams.current_order_overview(warehouse), sf0001, reference_sql.RPT_ORDER_OVERVIEW_SQL) == []


def test_order_updates_match_batch_load(spark, sf0001, split_dir):
    assert compare(jobs.stream_order_updates_load(spark, split_dir), sf0001, reference_sql.ORDER_BATCH_LOAD_SQL) == []


def test_line_vault_rows_do_not_depend_on_split(spark, sf0001, split_dir):
    warehouse = fresh_warehouse(spark, "lines-test")
    streams.stream_lines_into_vault(warehouse, split_dir, files_per_trigger=1)
    sat, link = (warehouse.vault_table(t, VAULT[t].schema()) for t in ("sat_order_product_details", "link_order_product"))
    sql = f"SELECT hk_link_order_product, hashdiff, add_to_cart_order, reordered, effective_from FROM ({reference_sql.SAT_ORDER_PRODUCT_DETAILS_SQL})"
    assert compare(sat.drop("load_timestamp", "record_source"), sf0001, sql) == []
    sql = f"SELECT hk_link_order_product, hk_order, hk_product FROM ({reference_sql.LINK_ORDER_PRODUCT_SQL})"
    assert compare(link.drop("load_timestamp", "record_source"), sf0001, sql) == []


def test_stopped_streams_go_on_with_later_files(spark, sf0001, split_dir, tmp_path):
    """The first call sees part of the files, the next one the rest: together the whole."""
    names = os.listdir(split_dir)
    for name in names:
        if "-part" not in name:
            shutil.copyfile(os.path.join(split_dir, name), tmp_path / name)
    folder = str(tmp_path)
    early = jobs.stream_product_reorder_counts(spark, folder).agg({"line_count": "sum"}).first()[0]
    jobs.stream_order_overview(spark, folder)
    for name in names:
        if "-part" in name:
            shutil.copyfile(os.path.join(split_dir, name), tmp_path / name)
    counts = jobs.stream_product_reorder_counts(spark, folder)
    assert counts.agg({"line_count": "sum"}).first()[0] > early
    expected = jobs.stream_product_reorder_counts(spark, split_dir)
    assert sorted(map(str, counts.collect())) == sorted(map(str, expected.collect()))
    assert compare(jobs.stream_order_overview(spark, folder), sf0001, reference_sql.RPT_ORDER_OVERVIEW_SQL) == []
    # Nothing new: nothing changes.
    assert sorted(map(str, jobs.stream_product_reorder_counts(spark, folder).collect())) == sorted(map(str, expected.collect()))


def test_a_missing_product_stays_missing(spark, tmp_path):
    # Made-up lines, one without a product, and a neighbour that isn't part of the table.
    rows = [(1, None, 1, 1), (1, 7, 2, None)]
    for name in ("order_products_prior", "order_products_train", "order_products_prior_old"):
        table = pa.table(dict(zip(streams.LINE_COLUMNS, map(list, zip(*rows, strict=True)), strict=True)), schema=LINES)
        pq.write_table(table if name.endswith("prior") else table.slice(0, 0 if name.endswith("train") else 2), tmp_path / f"{name}.parquet")
    found = {tuple(r) for r in jobs.stream_product_reorder_counts(spark, str(tmp_path)).collect()}
    assert found == {(None, 1, 1, 0, 1, 1.0), (7, 1, 0, 0, 1, 0.0)}
