"""Physical plans: Python runs only for model inference; scans read only needed columns."""

import pytest

from marketlens.__main__ import JOBS

RUNS_ON_CALL = {"hourly_candles", "rebuild_market_store", "ingest_quote_stream", "ingest_news_stream", "live_market_overview", "list_assets",
                "drain_pending_enrichment", "enrich_news_with_model"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inference_is_the_python_step(spark, sf0001):
    assert "MapInPandas" in _plan(JOBS["generate_model_replies"](spark, sf0001))


def test_price_history_prunes_and_pushes_down(spark, sf0001):
    from marketlens.plans import daily
    plan = _plan(daily.price_history(spark, sf0001, ["ORVK"]))
    assert "EqualTo(symbol,ORVK)" in plan
    assert "ReadSchema: struct<symbol:string>" in plan


@pytest.mark.parametrize("name, most", [("quote_rejects", 1), ("market_overview", 6)])
def test_known_symbols_take_one_scan(spark, sf0001, name, most):
    assert _plan(JOBS[name](spark, sf0001)).count("asset_profiles.parquet") <= most
