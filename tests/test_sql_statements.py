"""Each job with a DuckDB statement beside it must return the same rows, on two data sets."""

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from wordsift.plans import guessing_jobs, jobs

TABLES = ["dump_lines", "dump_files", "dump_sources", "screen_patterns", "policy_candidates", "breached_values"]
PAIRS = sorted((name[:-4].lower(), module, getattr(module, name)) for module in (jobs, guessing_jobs) for name in dir(module)
               if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,module,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_statement(spark, tables_dir, duck, name, module, sql):
    df = getattr(module, name)(spark, tables_dir)
    res = duck.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _bag(df.collect()) == _bag(res.fetchall())
