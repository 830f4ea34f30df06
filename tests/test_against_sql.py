"""Jobs compared with DuckDB statements of the same rules over the same input tables."""

import pytest

from marketlens.plans import assets, daily, news, quotes
from tests.compare import diff_rows, duck, run_sql, spark_rows

MODULES = (assets, daily, quotes, news)
CASES = {name: (getattr(module, name), module) for module in MODULES for name in module.sql_statements()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, module = CASES[name]
    cols, expected = run_sql(duck(sf001), module.sql_statements()[name])
    df = job(spark, sf001)
    assert df.columns == cols
    problems = diff_rows(spark_rows(df), expected)
    assert not problems, problems
