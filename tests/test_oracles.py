"""Each query with a DuckDB statement of its result must match it on stored tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from steedval.plans import queries
from steedval.sources.tables import SCHEMAS
from tests.compare import assert_same

SQL_DIR = Path(queries.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_result(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    base = str(data_root() / folder)
    got = getattr(queries, name)(spark, base)
    want = duckdb_result(base, (SQL_DIR / f"{name}.sql").read_text())
    assert list(want.columns) == got.columns, f"columns differ: {got.columns} vs {list(want.columns)}"
    assert_same(got.toPandas(), want, got.columns)
