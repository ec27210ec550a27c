"""The marts in plain Python, one ticker's rows after another, to check the Spark jobs."""

from __future__ import annotations

import hashlib
import statistics
from collections import defaultdict

import pandas as pd


def in_order(rows: list[tuple]) -> list[tuple]:
    """Rows by all their values, missing ones last."""
    return sorted(rows, key=lambda row: [(value is None, value if value is not None else 0) for value in row])


def by_ticker(rows) -> dict:
    """``(ticker, time, ...)`` rows by ticker, each list in series order."""
    series = defaultdict(list)
    for ticker, *rest in rows:
        series[ticker].append(tuple(rest))
    return {ticker: in_order(rest) for ticker, rest in series.items()}


def plain_rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(None if pd.isna(value) else value for value in row) for row in frame.itertuples(index=False)]


def mean(values: list) -> float | None:
    known = [value for value in values if value is not None]
    return sum(known) / len(known) if known else None


def rolling_scores(posts: pd.DataFrame) -> tuple[list[tuple], dict]:
    """Each post's ticker, time and mean of the last five scores; and that of the last post of each minute."""
    rolled, minutes = [], {}
    rows = plain_rows(posts[["asset_ticker", "fact_timestamp", "simulated_sentiment_score", "raw_text", "analytics_source"]])
    for ticker, series in by_ticker(rows).items():
        for i, (time, *_) in enumerate(series):
            score = mean([row[1] for row in series[max(0, i - 4):i + 1]])
            rolled.append((ticker, time, score))
            minutes[ticker, time and time.floor("min")] = score
    return rolled, minutes


def scored_ticks(prices: pd.DataFrame, posts: pd.DataFrame) -> pd.DataFrame:
    """Every tick with its rolling statistics, anomaly flag and panic index."""
    _, minutes = rolling_scores(posts)
    out = []
    for ticker, series in by_ticker(plain_rows(prices[["asset_ticker", "fact_timestamp", "asset_price", "traded_volume"]])).items():
        for i, (time, price, volume) in enumerate(series):
            last = [row[1] for row in series[max(0, i - 4):i + 1] if row[1] is not None]
            average, spread = mean(last), statistics.pstdev(last) if last else None
            before = series[i - 1][1] if i else None
            drop = max(0.0, (before - price) / before) if before and price is not None else 0.0
            score = minutes.get((ticker, time.floor("min"))) if ticker is not None and time is not None else None
            panic = min(1.0, 0.6 * drop + 0.4 * max(0.0, -(score or 0.0)))
            flag = spread is not None and spread > 0.02 * average and volume is not None and volume > 2
            out.append((time, ticker, price, volume, average, spread, flag, panic, score or 0.0))
    return pd.DataFrame(out, columns=[
        "fact_timestamp", "asset_ticker", "asset_price", "traded_volume", "rolling_avg_price", "rolling_price_volatility",
        "is_structural_anomaly", "market_panic_index", "social_sentiment_score"])


def text_key(text: str | None) -> str | None:
    return None if text is None else hashlib.md5(text.encode()).hexdigest()
