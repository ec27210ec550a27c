"""The gate's rules on small frames, including the empty-frame and NaN cases."""

import datetime as dt

import pytest

from tickwatch import queries as q
from tickwatch.operators import quality

PRICE_SCHEMA = "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double"
POST_SCHEMA = (
    "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, "
    "simulated_sentiment_score double, analytics_source string"
)
T0, T1 = dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 1, 0, 1)
GOOD_PRICES = [(T1, "SOLUSDT", 88.25, 0.0), (T0, "ETHUSDT", 2071.5, 640.0)]
# Made-up post text for the test.
GOOD_POST = (T1, "SOLUSDT", "quiet morning on the book", -0.15, "test")


def report(df, fn):
    return {r.rule: (r.failing_rows, r.passed) for r in fn(df).collect()}


def passed(rep):
    return sum(1 for _, ok in rep.values() if ok)


def test_empty_frames_pass(spark):
    p = report(spark.createDataFrame([], PRICE_SCHEMA), quality.staging_price_contract)
    s = report(spark.createDataFrame([], POST_SCHEMA), quality.staging_sentiment_contract)
    assert passed(p) == 6 and passed(s) == 5
    assert all(n == 0 for n, _ in list(p.values()) + list(s.values()))


@pytest.mark.parametrize("change, failed_rule", [
    (None, None),
    ((2, 0.0), "asset_price_positive"),
    ((1, "solusdt"), "asset_ticker_in_set"),
    ((3, -0.5), "traded_volume_non_negative"),
    ((2, float("nan")), "asset_price_not_null"),
    ((3, None), None),
])
def test_price_rules(spark, change, failed_rule):
    rows = [list(r) for r in GOOD_PRICES]
    if change:
        rows[0][change[0]] = change[1]
    rep = report(spark.createDataFrame([tuple(r) for r in rows], PRICE_SCHEMA), quality.staging_price_contract)
    if failed_rule is None:
        assert passed(rep) == 6
    else:
        assert passed(rep) == 5 and rep[failed_rule] == (1, False)


@pytest.mark.parametrize("change, failed_rule", [
    (None, None),
    ((3, -1.01), "score_in_range"),
    ((2, ""), "raw_text_min_length"),
    ((2, "😀😀😀"), None),
    ((1, None), "asset_ticker_not_null"),
    ((3, float("nan")), "score_not_null"),
])
def test_sentiment_rules(spark, change, failed_rule):
    row = list(GOOD_POST)
    if change:
        row[change[0]] = change[1]
    rep = report(spark.createDataFrame([tuple(row)], POST_SCHEMA), quality.staging_sentiment_contract)
    if failed_rule is None:
        assert passed(rep) == 5
    else:
        assert passed(rep) == 4 and rep[failed_rule] == (1, False)


def test_gate_verdict_and_row_quarantine(spark):
    prices = spark.createDataFrame(GOOD_PRICES + [(T1, " btcusdt", 0.0, -1.0)], PRICE_SCHEMA)
    posts = spark.createDataFrame([GOOD_POST], POST_SCHEMA)
    gate = quality.gate_report(prices, posts).collect()
    assert len(gate) == 11 and not any(r.published for r in gate)
    rows = quality.quarantined_rows(prices, posts).collect()
    assert len(rows) == 1
    assert rows[0].failed_rules == ["asset_price_positive", "asset_ticker_in_set", "traded_volume_non_negative"]


def test_quarantine_table_keeps_earlier_reports(spark, sf0001):
    from tickwatch.session import checkpoint_root

    first = q.quarantine_report(spark, sf0001).toPandas()
    again = q.quarantine_report(spark, sf0001).toPandas()
    reports = spark.read.parquet(f"{checkpoint_root(spark)}/quarantine_report/reports")
    assert len(first) > 0 and len(first) == len(again)
    assert reports.count() >= 2 * len(first) and reports.select("run_id").distinct().count() >= 2
