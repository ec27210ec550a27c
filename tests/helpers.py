"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb
import pandas as pd

LANDING_TABLES = ("raw_market_prices", "raw_sentiment", "feed_messages", "consumer_offsets")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.sql(f"create view {t} as select * from '{root}/{t}.parquet'")
    return con


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows; doubles within a relative tolerance."""
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    expected = expected[cols]
    assert len(actual) == len(expected), (len(actual), len(expected))

    def norm(df: pd.DataFrame) -> pd.DataFrame:
        out = df.copy()
        for c in cols:
            if out[c].dtype.kind in "mM":
                out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if getattr(out[c].dt, "tz", None) else out[c]
            if out[c].dtype == object:
                out[c] = out[c].astype(object).where(out[c].notna(), None)
                out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
        keys = [c for c in cols if out[c].dtype.kind != "f"] + [c for c in cols if out[c].dtype.kind == "f"]
        return out.sort_values(keys, na_position="last", key=lambda s: s.astype(str) if s.dtype == object else s).reset_index(drop=True)

    a, b = norm(actual), norm(expected)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            x = x.astype(float)
            y = y.astype(float)
            both_nan = x.isna() & y.isna()
            close = (x - y).abs() <= rel * (1.0 + y.abs())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} mismatches, e.g.\n{a[bad].head()}\n{b[bad].head()}"


def shuffled(df, metric: str = "shuffleBytesWritten") -> int:
    """Run ``df`` and add up what its shuffles wrote; files that it reads are not traced back."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if name == "ShuffleExchangeExec":
                total += node.metrics().apply(metric).value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total
