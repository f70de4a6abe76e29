"""Archive backfill jobs against DuckDB SQL that restates them."""

import duckdb
import pytest
from brute_force import assert_same_rows

from tapewire.plans import archive_sql, jobs

CASES = [
    ("archive_instrument_columns", archive_sql.ARCHIVE_INSTRUMENT_COLUMNS_SQL),
    ("parse_instrument_rows", archive_sql.PARSE_INSTRUMENT_ROWS_SQL),
    ("archive_position_view", archive_sql.ARCHIVE_POSITION_VIEW_SQL),
    ("archive_market_value_1min", archive_sql.ARCHIVE_MARKET_VALUE_1MIN_SQL),
    ("archive_position_1min", archive_sql.ARCHIVE_POSITION_1MIN_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW instrument_archive AS SELECT * FROM read_parquet('{folder}/instrument_archive.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, which, name, sql):
    folder = str(data_root / which)
    df = getattr(jobs, name)(spark, folder)
    expected = duck(folder, sql)
    assert expected, "the SQL returned no rows"
    assert_same_rows([r.asDict() for r in df.collect()], expected, df.columns)
