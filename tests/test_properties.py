"""Properties: batching and replays do not change merged state; measures never look ahead."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import decode, measures, merge, validate

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
BASE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

message = st.tuples(
    st.sampled_from(["AAA", "BBB", "ZZZ"]),
    st.integers(0, 3),                                   # minute of the bar
    st.one_of(st.none(), st.floats(1, 1000, allow_nan=False).map(lambda x: round(x, 3))),
    st.one_of(st.none(), st.integers(0, 10_000)),
)


def _envelopes(spark, items):
    rows = []
    for i, (symbol, minute, close, volume) in enumerate(items):
        body = {"symbol": symbol, "timestamp": f"2026-06-26T10:0{minute}:00Z", "open": 1.0, "high": 2.0, "low": 0.5,
                "close": close, "volume": volume}
        rows.append(("market.quotes", i % 2, i, BASE + dt.timedelta(seconds=i), None, json.dumps(body).encode()))
    return spark.createDataFrame(rows, SCHEMA)


def _state(df):
    return sorted(tuple(r) for r in df.drop(merge.ARRIVAL).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(message, min_size=1, max_size=12), cut=st.integers(0, 12), data=st.data())
def test_batching_and_replay_do_not_change_quotes(spark, items, cut, data):
    assets = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    checked = validate.quote_checks(decode.decode_quote_fields(_envelopes(spark, items)), assets)
    updates = merge.quote_updates(checked)
    whole = merge.upsert_quotes(None, updates)
    first = updates.where(f"_arrival.offset < {cut}")
    second = updates.where(f"_arrival.offset >= {cut}")
    later_first = data.draw(st.booleans())
    a, b = (second, first) if later_first else (first, second)
    staged = merge.upsert_quotes(merge.upsert_quotes(None, a), b)
    replayed = merge.upsert_quotes(staged, updates)
    assert _state(staged) == _state(whole) == _state(replayed)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes=st.lists(st.one_of(st.none(), st.integers(0, 500)), min_size=2, max_size=70), extra=st.integers(1, 10))
def test_measures_never_look_ahead(spark, closes, extra):
    def bars(values):
        rows = [("S", dt.date(2026, 1, 1) + dt.timedelta(days=i), None if c is None else Decimal(c), 100)
                for i, c in enumerate(values)]
        return spark.createDataFrame(rows, "symbol string, trade_date date, close decimal(14,4), volume bigint")

    short = {r.trade_date: tuple(r) for r in measures.compute_measures(bars(closes)).collect()}
    longer = {r.trade_date: tuple(r) for r in measures.compute_measures(bars(closes + [7] * extra)).collect()}
    assert all(longer[d] == row for d, row in short.items())


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=5),
              st.floats(allow_nan=False, allow_infinity=False, width=32)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6)


def _mutations(text: str):
    """Made-up damaged variants of a JSON text, for the test."""
    yield text
    yield text + " trailing"
    yield text + "]"
    yield text.replace('"', "'")
    yield text[: max(1, len(text) // 2)]
    if text.endswith("}") and len(text) > 2:
        yield text[:-1] + ",}"
        yield text[:-1] + ', "k": 1, "k": 2}'


def test_asset_merge_joins_once_and_finds_the_start_of_the_current_state(spark):
    from datetime import datetime
    from marketlens.operators import merge
    names = ["Old", "New", "Old", "Old", None, None]
    rows = [("AB", datetime(2026, 1, day), name, *[None] * 6) for day, name in enumerate(names[:4], 1)]
    rows += [("CD", datetime(2026, 1, day), name, *[None] * 6) for day, name in enumerate(names, 1)]
    snapshots = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, " + ", ".join(f"{a} string" for a in merge.ASSET_ATTRIBUTES))
    assets = merge.upsert_assets(None, snapshots)
    assert {(r.symbol, r.name, r.updated_at.day, r.last_fetched_at.day) for r in assets.collect()} == {("AB", "Old", 3, 4), ("CD", None, 5, 6)}
    assert assets._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
