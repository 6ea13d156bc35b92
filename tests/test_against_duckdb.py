"""Every job with a DuckDB statement gives the same rows as that statement, in order where it has one."""

import decimal
import os

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.plans.duckdb_statements import available, duckdb_sql

# Jobs whose rows come back in no particular order.
UNORDERED = {"dim_region", "dim_country", "dim_customer", "dim_product_category", "dim_product", "append_export_batches", "empty_export_fields", "unknown_product_lines", "truncated_order_lists", "scan_packed_tsv", "fact_order_detail", "load_rejects", "map_region", "map_country", "map_customer", "map_product_category", "map_product"}
INPUT_TABLES = ["export_lines", "export_manifest", "product_catalog"]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for t in INPUT_TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("job", available())
def test_job_matches_duckdb(spark, con, data_dir, job):
    want = _rows(con.sql(duckdb_sql(job)).fetchall())
    got = _rows(r for r in getattr(jobs, job)(spark, data_dir).collect())
    if job in UNORDERED:
        assert sorted(got, key=repr) == sorted(want, key=repr)
    else:
        assert got == want
