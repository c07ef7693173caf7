"""Every job with DuckDB oracle SQL returns exactly the rows that SQL states."""

import pytest

from tillhouse import jobs
from tillhouse.oracles import oracle_queries
from tillhouse.testing import diff, duckdb_rows, row_multiset

TABLES = [
    "drop_files",
    "drop_lines",
    "drop_records",
    "stores",
    "product_categories",
    "products",
    "price_revisions",
    "finance_ledger",
]
ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    cols, expected = duckdb_rows(root, TABLES, ORACLES[name])
    df = getattr(jobs, name)(spark, root)
    assert list(df.columns) == cols
    got = row_multiset(df.collect())
    want = row_multiset(expected)
    assert got == want, diff(want, got)
