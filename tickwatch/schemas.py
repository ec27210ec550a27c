"""Declared schemas of every relation. Nothing in the library infers a schema."""

from pyspark.sql import types as T

RAW_MARKET_PRICES = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

RAW_SENTIMENT = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("asset_tag", T.StringType()),
    T.StructField("text_payload", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("commit_metadata", T.StringType()),
])

STG_MARKET_PRICES = T.StructType([
    T.StructField("fact_timestamp", T.TimestampNTZType()),
    T.StructField("asset_ticker", T.StringType()),
    T.StructField("asset_price", T.DoubleType()),
    T.StructField("traded_volume", T.DoubleType()),
])

STG_SENTIMENT = T.StructType([
    T.StructField("fact_timestamp", T.TimestampNTZType()),
    T.StructField("asset_ticker", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("simulated_sentiment_score", T.DoubleType()),
    T.StructField("analytics_source", T.StringType()),
])

# Landing tables by name, as the ingest job writes them.
LANDING = {
    "raw_market_prices": RAW_MARKET_PRICES,
    "raw_sentiment": RAW_SENTIMENT,
}

# Every input table the library reads, by name.
TABLES = {
    **LANDING,
    "feed_messages": FEED_MESSAGES,
    "consumer_offsets": CONSUMER_OFFSETS,
}

# Topic names of the two feeds.
PRICE_TOPIC = "market_prices"
SENTIMENT_TOPIC = "social_sentiment"

# The tickers the data contracts accept, compared exactly.
ACCEPTED_TICKERS = ("BTCUSDT", "ETHUSDT", "SOLUSDT")
