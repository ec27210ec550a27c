"""Data-quality rules, contracts and model tests.

A rule is a name and a *failing* condition per row. A contract runs all of its
rules in one aggregate over the relation (one ``count_if`` per rule plus the
row count), so checking eleven rules costs one scan per relation, partially
aggregated on every task. Results are tiny and can be collected safely.

Semantics shared by every rule: value rules skip missing values (null, and
NaN for doubles), so a null volume passes ``*_non_negative``; no rule has a
tolerance, so one failing row fails it; an empty relation passes with 0.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.scoring import missing
from tickwatch.operators.staging import STG_MARKET_PRICES_SQL, STG_SENTIMENT_SQL
from tickwatch.schemas import ACCEPTED_TICKERS

MIN_TEXT_LENGTH = 3
SCORE_MIN = -1.0
SCORE_MAX = 1.0


@dataclass(frozen=True)
class Rule:
    name: str
    column: str
    kind: str  # not_null | in_set | positive | non_negative | min_length | in_range

    def failing(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        is_double = dict(df.dtypes)[self.column] in ("double", "float")
        present = ~missing(c) if is_double else c.isNotNull()
        if self.kind == "not_null":
            return ~present
        if self.kind == "in_set":
            return present & ~c.isin(*ACCEPTED_TICKERS)
        if self.kind == "positive":
            return present & (c <= F.lit(0.0))
        if self.kind == "non_negative":
            return present & (c < F.lit(0.0))
        if self.kind == "min_length":
            return present & (F.char_length(c) < F.lit(MIN_TEXT_LENGTH))
        if self.kind == "in_range":
            return present & ((c < F.lit(SCORE_MIN)) | (c > F.lit(SCORE_MAX)))
        raise ValueError(f"unknown rule kind {self.kind}")


def price_rules(ts: str, ticker: str, price: str, volume: str) -> list[Rule]:
    """The six price rules, named after the columns they check."""
    return [
        Rule(f"{ts}_not_null", ts, "not_null"),
        Rule(f"{ticker}_not_null", ticker, "not_null"),
        Rule(f"{price}_not_null", price, "not_null"),
        Rule(f"{ticker}_in_set", ticker, "in_set"),
        Rule(f"{price}_positive", price, "positive"),
        Rule(f"{volume}_non_negative", volume, "non_negative"),
    ]


def sentiment_rules(ts: str, ticker: str, text: str, score: str, score_name: str) -> list[Rule]:
    """The five sentiment rules; no rule checks the ticker set."""
    return [
        Rule(f"{ts}_not_null", ts, "not_null"),
        Rule(f"{ticker}_not_null", ticker, "not_null"),
        Rule(f"{score_name}_not_null", score, "not_null"),
        Rule(f"{text}_min_length", text, "min_length"),
        Rule(f"{score_name}_in_range", score, "in_range"),
    ]


RAW_PRICE_RULES = price_rules("timestamp", "ticker", "price", "volume")
RAW_SENTIMENT_RULES = sentiment_rules(
    "timestamp", "asset_tag", "text_payload", "sentiment_score", "sentiment_score"
)
STAGING_PRICE_RULES = price_rules("fact_timestamp", "asset_ticker", "asset_price", "traded_volume")
STAGING_SENTIMENT_RULES = sentiment_rules(
    "fact_timestamp", "asset_ticker", "raw_text", "simulated_sentiment_score", "score"
)

# The gate's rules by landing table, as they apply to landed columns.
LANDED_ROW_RULES = {
    "raw_market_prices": [replace(raw, name=staged.name) for raw, staged in zip(RAW_PRICE_RULES, STAGING_PRICE_RULES)],
    "raw_sentiment": [replace(raw, name=staged.name) for raw, staged in zip(RAW_SENTIMENT_RULES, STAGING_SENTIMENT_RULES)],
}


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row: the row count and the failing-row count of every rule."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule.failing(df)).alias(rule.name) for rule in rules],
    )


def rule_report(df: DataFrame, rules: list[Rule], with_rows: bool = False) -> DataFrame:
    """One row per rule: ``rule``, ``failing_rows``, ``passed`` (from a single aggregate).

    With ``with_rows`` each row also carries ``relation_rows``, the row count
    of the relation, from the same aggregate.
    """
    counts = rule_counts(df, rules)
    stack = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    long = counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, failing_rows)", "_rows")
    extra = [F.col("_rows").cast("long").alias("relation_rows")] if with_rows else []
    return long.select(
        "rule",
        F.col("failing_rows").cast("long").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
        *extra,
    )


def raw_price_contract(raw_prices: DataFrame) -> DataFrame:
    return rule_report(raw_prices, RAW_PRICE_RULES)


def raw_sentiment_contract(raw_posts: DataFrame) -> DataFrame:
    return rule_report(raw_posts, RAW_SENTIMENT_RULES)


def staging_price_contract(stg_prices: DataFrame) -> DataFrame:
    return rule_report(stg_prices, STAGING_PRICE_RULES)


def staging_sentiment_contract(stg_posts: DataFrame) -> DataFrame:
    return rule_report(stg_posts, STAGING_SENTIMENT_RULES)


def gate_report(stg_prices: DataFrame, stg_posts: DataFrame, with_rows: bool = False) -> DataFrame:
    """The gate: eleven staging rules with ``relation`` and a shared ``published`` verdict.

    With ``with_rows`` each row also carries its relation's row count.
    """
    both = rule_report(stg_prices, STAGING_PRICE_RULES, with_rows).withColumn(
        "relation", F.lit("stg_market_prices")
    ).unionByName(
        rule_report(stg_posts, STAGING_SENTIMENT_RULES, with_rows).withColumn(
            "relation", F.lit("stg_sentiment")
        )
    )
    # Eleven rows: one window over all of them carries the shared verdict.
    everything = Window.partitionBy(F.lit(0))
    return both.select(
        "relation", "rule", "failing_rows", "passed",
        F.bool_and("passed").over(everything).alias("published"),
        *(["relation_rows"] if with_rows else []),
    )


def broken_rules(df: DataFrame, rules: list[Rule]) -> Column:
    """The names of the rules that a row of ``df`` breaks, in ascending order."""
    names = F.array_compact(F.array(*[F.when(rule.failing(df), F.lit(rule.name)) for rule in rules]))
    return F.array_sort(F.array_distinct(names))


def quarantined_rows(stg_prices: DataFrame, stg_posts: DataFrame) -> DataFrame:
    """Every staged row that breaks a gate rule, with its failed rules in ascending order."""

    def failed(df: DataFrame, rules: list[Rule], relation: str) -> DataFrame:
        return df.select(
            F.lit(relation).alias("relation"),
            "fact_timestamp",
            "asset_ticker",
            broken_rules(df, rules).alias("failed_rules"),
        ).filter(F.size("failed_rules") > 0)

    return failed(stg_prices, STAGING_PRICE_RULES, "stg_market_prices").unionByName(
        failed(stg_posts, STAGING_SENTIMENT_RULES, "stg_sentiment")
    )


def unknown_tickers(stg_prices: DataFrame, stg_posts: DataFrame) -> DataFrame:
    """Non-null tickers outside the accepted set, per feed, with row counts."""

    def unknown(df: DataFrame, feed: str) -> DataFrame:
        t = F.col("asset_ticker")
        return df.filter(t.isNotNull() & ~t.isin(*ACCEPTED_TICKERS)).groupBy(
            F.lit(feed).alias("feed"), t
        ).agg(F.count(F.lit(1)).alias("row_count"))

    return unknown(stg_prices, "prices").unionByName(unknown(stg_posts, "posts"))


def duplicate_ticks(stg_prices: DataFrame) -> DataFrame:
    """Every (ticker, time) held by two or more staged ticks, with row and distinct-row counts."""
    grouped = stg_prices.groupBy("asset_ticker", "fact_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("asset_price", "traded_volume")).alias("distinct_rows"),
    )
    return grouped.filter(F.col("row_count") >= 2)


def panic_violations(panic: DataFrame) -> DataFrame:
    """Rows outside [0, 1] ('out_of_bounds') and repeated grains ('duplicate_grain')."""
    idx = F.col("market_panic_index")
    bounds = panic.filter((idx < 0) | (idx > 1)).select(
        "asset_ticker", "fact_timestamp", idx, F.lit("out_of_bounds").alias("failure_reason")
    )
    grains = panic.groupBy("asset_ticker", "fact_timestamp").agg(
        F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1).select(
        "asset_ticker",
        "fact_timestamp",
        F.lit(None).cast("double").alias("market_panic_index"),
        F.lit("duplicate_grain").alias("failure_reason"),
    )
    return bounds.unionByName(grains)


# The declared model checks: (relation, column, test).
MODEL_CHECKS = [
    *[("stg_market_prices", c, "not_null")
      for c in ("fact_timestamp", "asset_ticker", "asset_price", "traded_volume")],
    *[("stg_sentiment", c, "not_null")
      for c in ("fact_timestamp", "asset_ticker", "raw_text", "simulated_sentiment_score")],
    ("dim_assets", "asset_key", "not_null"),
    ("dim_assets", "asset_ticker", "not_null"),
    ("fact_market_panic_index", "asset_ticker", "not_null"),
    ("fact_market_panic_index", "fact_timestamp", "not_null"),
    ("fact_market_panic_index", "market_panic_index", "not_null"),
    ("fact_market_anomalies", "anomaly_key", "not_null"),
    ("fact_market_anomalies", "asset_ticker", "not_null"),
    ("fact_market_anomalies", "is_structural_anomaly", "not_null"),
    ("stg_market_prices", "asset_ticker", "accepted_values"),
    ("stg_sentiment", "asset_ticker", "accepted_values"),
    ("dim_assets", "asset_ticker", "accepted_values"),
    ("fact_market_panic_index", "asset_ticker", "accepted_values"),
    ("dim_assets", "asset_key", "unique"),
    ("dim_assets", "asset_ticker", "unique"),
    ("fact_market_anomalies", "anomaly_key", "unique"),
]


def model_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """Failing-row counts of the 23 declared checks over the named relations.

    not_null counts null rows; accepted_values counts non-null values outside
    the accepted tickers; unique counts distinct non-null values held by more
    than one row. Row checks of one relation share a single aggregate.
    """
    parts: list[DataFrame] = []
    for relation, df in relations.items():
        checks = [(c, t) for r, c, t in MODEL_CHECKS if r == relation and t != "unique"]
        if checks:
            aggs = []
            for column, test in checks:
                c = F.col(column)
                cond = c.isNull() if test == "not_null" else (
                    c.isNotNull() & ~c.isin(*ACCEPTED_TICKERS)
                )
                aggs.append(F.count_if(cond).alias(f"{column}|{test}"))
            counts = df.agg(*aggs)
            stack = ", ".join(
                f"'{column}', '{test}', `{column}|{test}`" for column, test in checks
            )
            parts.append(
                counts.selectExpr(
                    f"stack({len(checks)}, {stack}) as (column_name, test, failing_rows)"
                ).withColumn("relation", F.lit(relation))
            )
        for r, column, test in MODEL_CHECKS:
            if r == relation and test == "unique":
                repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(
                    F.col("count") > 1
                )
                parts.append(
                    repeated.agg(F.count(F.lit(1)).alias("failing_rows")).select(
                        F.lit(column).alias("column_name"),
                        F.lit(test).alias("test"),
                        "failing_rows",
                        F.lit(relation).alias("relation"),
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "relation", "column_name", "test", F.col("failing_rows").cast("long").alias("failing_rows")
    )


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the landing tables, used by the tests.

_ACCEPTED_SQL = "('BTCUSDT', 'ETHUSDT', 'SOLUSDT')"


def _present(col: str, double: bool) -> str:
    return f"({col} is not null and not isnan({col}))" if double else f"({col} is not null)"


def _rules_sql(relation: str, rules: list[Rule], doubles: set[str]) -> str:
    exprs = []
    for r in rules:
        present = _present(r.column, r.column in doubles)
        cond = {
            "not_null": f"not {present}",
            "in_set": f"{present} and {r.column} not in {_ACCEPTED_SQL}",
            "positive": f"{present} and {r.column} <= 0",
            "non_negative": f"{present} and {r.column} < 0",
            "min_length": f"{present} and length({r.column}) < {MIN_TEXT_LENGTH}",
            "in_range": f"{present} and ({r.column} < -1 or {r.column} > 1)",
        }[r.kind]
        exprs.append(
            f"select '{r.name}' as rule, count(*) filter (where {cond}) as failing_rows from {relation}"
        )
    body = " union all ".join(exprs)
    return f"select rule, failing_rows, failing_rows = 0 as passed from ({body})"


RAW_PRICE_CONTRACT_SQL = _rules_sql("raw_market_prices", RAW_PRICE_RULES, {"price", "volume"})
RAW_SENTIMENT_CONTRACT_SQL = _rules_sql("raw_sentiment", RAW_SENTIMENT_RULES, {"sentiment_score"})
STAGING_PRICE_CONTRACT_SQL = (
    f"with stg_market_prices as ({STG_MARKET_PRICES_SQL}) "
    + _rules_sql("stg_market_prices", STAGING_PRICE_RULES, {"asset_price", "traded_volume"})
)
STAGING_SENTIMENT_CONTRACT_SQL = (
    f"with stg_sentiment as ({STG_SENTIMENT_SQL}) "
    + _rules_sql("stg_sentiment", STAGING_SENTIMENT_RULES, {"simulated_sentiment_score"})
)

GATED_REFRESH_SQL = f"""
with stg_market_prices as ({STG_MARKET_PRICES_SQL}),
stg_sentiment as ({STG_SENTIMENT_SQL}),
r as (
  select 'stg_market_prices' as relation, *
  from ({_rules_sql("stg_market_prices", STAGING_PRICE_RULES, {"asset_price", "traded_volume"})})
  union all
  select 'stg_sentiment' as relation, *
  from ({_rules_sql("stg_sentiment", STAGING_SENTIMENT_RULES, {"simulated_sentiment_score"})})
)
select relation, rule, failing_rows, passed, bool_and(passed) over () as published from r
"""

QUARANTINE_REPORT_SQL = f"""
with g as ({GATED_REFRESH_SQL})
select relation, rule, failing_rows,
       (select count(*) from raw_market_prices) as market_rows,
       (select count(*) from raw_sentiment) as sentiment_rows
from g where not passed
"""

UNKNOWN_TICKERS_SQL = f"""
select 'prices' as feed, ticker as asset_ticker, count(*) as row_count from raw_market_prices
where ticker is not null and ticker not in {_ACCEPTED_SQL} group by ticker
union all
select 'posts' as feed, asset_tag as asset_ticker, count(*) as row_count from raw_sentiment
where asset_tag is not null and asset_tag not in {_ACCEPTED_SQL} group by asset_tag
"""

DUPLICATE_TICKS_SQL = """
select ticker as asset_ticker, "timestamp" as fact_timestamp, count(*) as row_count,
       count(distinct (price, volume)) as distinct_rows
from raw_market_prices group by ticker, "timestamp" having count(*) >= 2
"""


def _failed_rules_sql(rules: list[Rule], doubles: set[str]) -> str:
    parts = []
    for r in rules:
        present = _present(r.column, r.column in doubles)
        cond = {
            "not_null": f"not {present}",
            "in_set": f"{present} and {r.column} not in {_ACCEPTED_SQL}",
            "positive": f"{present} and {r.column} <= 0",
            "non_negative": f"{present} and {r.column} < 0",
            "min_length": f"{present} and length({r.column}) < {MIN_TEXT_LENGTH}",
            "in_range": f"{present} and ({r.column} < -1 or {r.column} > 1)",
        }[r.kind]
        parts.append(f"case when {cond} then '{r.name}' end")
    return f"list_sort(list_filter([{', '.join(parts)}], lambda x: x is not null))"


QUARANTINED_ROWS_SQL = f"""
with stg_market_prices as ({STG_MARKET_PRICES_SQL}),
stg_sentiment as ({STG_SENTIMENT_SQL}),
q as (
  select 'stg_market_prices' as relation, fact_timestamp, asset_ticker,
         {_failed_rules_sql(STAGING_PRICE_RULES, {"asset_price", "traded_volume"})} as failed_rules
  from stg_market_prices
  union all
  select 'stg_sentiment' as relation, fact_timestamp, asset_ticker,
         {_failed_rules_sql(STAGING_SENTIMENT_RULES, {"simulated_sentiment_score"})} as failed_rules
  from stg_sentiment
)
select * from q where len(failed_rules) > 0
"""
