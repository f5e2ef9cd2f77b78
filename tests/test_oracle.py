"""Every job with a SQL statement of its result matches DuckDB on the tables.

Compared order-insensitively, with floats to twelve significant digits, on
the sf0.01 tables and on the small table set with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import duck_for, duck_rows, first_difference, spark_rows
from tunetrail.plans import cleaning, habits, ingest, listener, platform, steps

MODULES = (cleaning, habits, ingest, listener, platform, steps)
CASES = [
    (module, name.lower()[: -len("_sql")])
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL")
    and hasattr(module, name.lower()[: -len("_sql")])
    and getattr(module, name.lower()[: -len("_sql")]).__module__ == module.__name__
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, data_dir, tables, module, name):
    tables_dir = f"{data_dir}/{tables}"
    con = duck_for(tables_dir)
    sql = getattr(module, name.upper() + "_SQL")
    df = getattr(module, name)(spark, tables_dir)
    assert df.columns == [d[0] for d in con.execute(sql).description]
    got = spark_rows(df)
    expected = duck_rows(con, sql)
    assert not first_difference(got, expected), first_difference(got, expected)


def test_enough_cases():
    assert len(CASES) >= 40
