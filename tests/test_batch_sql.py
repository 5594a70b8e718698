"""Every batch job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from roadlens.plans import batch, ingest, publish, raw_files
from tests.oracle import assert_matches_sql

SQL_DIR = Path(batch.__file__).parent
MODULES = (batch, ingest, publish, raw_files)


def _job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if _job(p.stem) is not None)


@pytest.mark.parametrize("name", CASES)
def test_batch_job_matches_sql(spark, sf_mid, name):
    df = _job(name)(spark, sf_mid)
    assert_matches_sql(df, (SQL_DIR / f"{name}.sql").read_text(), sf_mid)


@pytest.mark.parametrize("name", CASES)
def test_batch_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = _job(name)(spark, odd_dir)
    assert_matches_sql(df, (SQL_DIR / f"{name}.sql").read_text(), odd_dir)
