"""Every job that has reference SQL gives the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from basketvault.plans import jobs
from basketvault.plans import reference_sql
from oracle import compare

NAMES = sorted(k[: -len("_SQL")].lower() for k in dir(reference_sql) if k.endswith("_SQL") and not k.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_small_data_set(spark, sf0001, name):
    assert compare(getattr(jobs, name)(spark, sf0001), sf0001, getattr(reference_sql, name.upper() + "_SQL")) == []


ODD_NAMES = [n for n in NAMES if not n.startswith("stream_")]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_data_set(spark, odd_dir, name):
    assert compare(getattr(jobs, name)(spark, odd_dir), odd_dir, getattr(reference_sql, name.upper() + "_SQL")) == []
