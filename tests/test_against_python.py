"""Jobs compared with plain-Python statements of the same rules on the stored tables."""

import pyarrow.parquet as pq

from marketlens.plans import assets
from tests.compare import diff_rows, spark_rows


def _replies(folder):
    return pq.read_table(f"{folder}/model_replies.parquet").to_pylist()


def test_scan_market_history_clamps_month_ends(spark, sf001):
    import datetime as dt

    from marketlens.plans import daily
    as_of = dt.date(2026, 5, 31)
    tracked = {r["symbol"] for r in pq.read_table(f"{sf001}/universe.parquet").to_pylist()}
    expected = []
    for r in pq.read_table(f"{sf001}/daily_history.parquet").to_pylist():
        day = dt.date.fromisoformat(r["timestamp"][:10])
        # One calendar month before May 31 clamps to April 30.
        if r["symbol"] in tracked and dt.date(2026, 4, 30) < day <= as_of:
            expected.append((r["symbol"], r["timestamp"], day, r["Open"], r["High"], r["Low"], r["Close"],
                             r["Volume"], r["fetched_at"]))
    got = spark_rows(daily.scan_market_history(spark, sf001, as_of, months=1))
    assert got and not diff_rows(got, expected)
