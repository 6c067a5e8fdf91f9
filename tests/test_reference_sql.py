"""Each deterministic job equals its reference SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from aircast import jobs
from aircast.oracles import oracle_names, oracle_sql

from tests.helpers import rows

TABLES = ["monitor_sites", "pollution_history", "pollution_current", "weather_history", "aqi_features", "model_registry"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_reference_sql(spark, duck, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    res = duck.execute(oracle_sql()[name])
    assert got.columns == [c[0] for c in res.description]
    from tests.helpers import norm
    expected = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert rows(got) == expected
