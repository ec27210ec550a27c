"""Decoding of the message envelope: route, normalise, convert, land or reject.

Input rows are messages ``(topic, kafka_partition, kafka_offset, msg_key,
msg_value, broker_ts)`` as a Kafka source or the stored topic log provides
them. Each message gets exactly one outcome:

* ``rejected`` / ``bad_json``: the value is null, not UTF-8, not JSON, or JSON
  that is not an object;
* ``dropped`` / ``no_ticker``: a price message with neither a non-empty
  ``ticker`` string nor a non-null ``asset_tag`` (an empty ``asset_tag`` is kept);
* ``rejected`` / ``uncastable``: a present, non-null field that does not
  convert to its column type;
* ``landed``: everything else. Missing or null fields land as null and extra
  fields are ignored. Retried messages land again.

Numbers convert from JSON numbers or from strings holding a decimal number.
Times convert from ISO-8601 text with 'T' or a space, with or without a UTC
offset; offsets are applied, so every stored time is UTC without zone.

JSON is parsed once per message into Spark's VARIANT type, and each field's
JSON type is read from it, so decoding runs inside the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.schemas import PRICE_TOPIC, SENTIMENT_TOPIC

ENVELOPE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "broker_ts"]

_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
# A decimal number written as text, with optional sign, fraction and exponent.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# ISO-8601 date and time with 'T' or a space, optional fraction and UTC offset.
_ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d+)?)?)(Z|z|[+-]\d{2}(:?\d{2})?)?$"


_OFFSET = r":.*(Z|z|[+-]\d{2}(:?\d{2})?)$"
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _jtype(v: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'DECIMAL(..)', 'VOID' (null), ...; null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_number(jtype: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        cond = cond | jtype.startswith(prefix)
    return cond


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text to a UTC zone-less timestamp; null when it does not parse.

    The text is validated once; text without an offset is read as UTC by
    appending 'Z', and the instant is turned into UTC wall time with epoch
    arithmetic, so the session time zone never matters.
    """
    utc = F.when(text.rlike(_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    # A cast needs seconds, and minutes in the offset.
    utc = F.regexp_replace(utc, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|z|[+-])", "$1:00$2")
    utc = F.regexp_replace(utc, r"([+-]\d{2})$", "$1:00")
    instant = F.when(text.rlike(_ISO_TIME), utc.try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH))


_NUMERIC_FIELDS = ("price", "volume", "sentiment_score")
_TEXT_FIELDS = ("ticker", "asset_tag", "text_payload", "source")


def decode(messages: DataFrame) -> DataFrame:
    """Every message with its outcome, reason and the landing columns of its feed.

    Output columns: the envelope, ``outcome``, ``reason``, ``timestamp``,
    ``ticker``, ``price``, ``volume`` (prices) and ``asset_tag``,
    ``text_payload``, ``sentiment_score``, ``source`` (posts). Landing columns
    are null for messages of the other feed.

    The work is split into projections that each compute a value once: parse,
    then read field types and texts, then convert, then decide the outcome.
    Spark keeps these apart because each value is used several times.
    """
    text = F.when(F.expr("is_valid_utf8(msg_value)"), F.col("msg_value").cast("string"))
    # The parser ignores what follows a value, so each text is parsed as the first
    # item of an array that a number made from the text ends.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    wrapped = messages.select(*ENVELOPE_COLUMNS, array.alias("_a"), end.alias("_end"))
    alone = F.try_variant_get("_a", "$[1]", "bigint") == F.col("_end")
    parsed = wrapped.select(*ENVELOPE_COLUMNS, F.when(alone, F.try_variant_get("_a", "$[0]", "variant")).alias("_v"))

    v = F.col("_v")
    fields = parsed.select(
        *ENVELOPE_COLUMNS,
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        _jtype(v, "timestamp").alias("_t_timestamp"),
        F.try_variant_get(v, "$.timestamp", "string").alias("_s_timestamp"),
        *[_jtype(v, f).alias(f"_t_{f}") for f in _NUMERIC_FIELDS + ("ticker",)],
        *[F.try_variant_get(v, f"$.{f}", "string").alias(f"_s_{f}") for f in _NUMERIC_FIELDS + _TEXT_FIELDS],
        *[F.try_variant_get(v, f"$.{f}", "double").alias(f"_n_{f}") for f in _NUMERIC_FIELDS],
    )

    def present(name: str) -> Column:
        t = F.col(f"_t_{name}")
        return t.isNotNull() & (t != F.lit("VOID"))

    def number(name: str) -> Column:
        t, s = F.col(f"_t_{name}"), F.col(f"_s_{name}")
        return (
            F.when(_is_number(t), F.col(f"_n_{name}"))
            .when((t == F.lit("STRING")) & s.rlike(_DECIMAL_TEXT), F.trim(s).try_cast("double"))
        )

    ticker_text = F.col("_s_ticker")
    converted = fields.select(
        *ENVELOPE_COLUMNS,
        "_is_object",
        *[present(f).alias(f"_p_{f}") for f in ("timestamp",) + _NUMERIC_FIELDS],
        F.when(F.col("_t_timestamp") == F.lit("STRING"), parse_iso_time(F.col("_s_timestamp"))).alias("timestamp"),
        *[number(f).alias(f"_c_{f}") for f in _NUMERIC_FIELDS],
        F.when(
            (F.col("_t_ticker") == F.lit("STRING")) & (ticker_text != F.lit("")), ticker_text
        ).otherwise(F.col("_s_asset_tag")).alias("_chosen"),
        *[F.col(f"_s_{f}") for f in ("asset_tag", "text_payload", "source")],
    )

    def bad(name: str) -> Column:
        value = F.col("timestamp") if name == "timestamp" else F.col(f"_c_{name}")
        return F.col(f"_p_{name}") & value.isNull()

    topic = F.col("topic")
    is_price = topic == F.lit(PRICE_TOPIC)
    is_post = topic == F.lit(SENTIMENT_TOPIC)
    reason = (
        F.when(~F.col("_is_object"), F.lit("bad_json"))
        .when(is_price & F.col("_chosen").isNull(), F.lit("no_ticker"))
        .when(is_price & (bad("timestamp") | bad("price") | bad("volume")), F.lit("uncastable"))
        .when(is_post & (bad("timestamp") | bad("sentiment_score")), F.lit("uncastable"))
        .when(~(is_price | is_post), F.lit("unknown_topic"))
    )
    decided = converted.select("*", reason.alias("reason"))
    r = F.col("reason")
    outcome = (
        F.when(r.isNull(), F.lit("landed"))
        .when(r == F.lit("no_ticker"), F.lit("dropped"))
        .otherwise(F.lit("rejected"))
    )
    values = F.struct(
        outcome.alias("outcome"),
        F.col("reason").alias("reason"),
        F.col("timestamp").alias("timestamp"),
        F.when(is_price, F.col("_chosen")).alias("ticker"),
        F.when(is_price, F.col("_c_price")).alias("price"),
        F.when(is_price, F.col("_c_volume")).alias("volume"),
        F.when(is_post, F.col("_s_asset_tag")).alias("asset_tag"),
        F.when(is_post, F.col("_s_text_payload")).alias("text_payload"),
        F.when(is_post, F.col("_c_sentiment_score")).alias("sentiment_score"),
        F.when(is_post, F.col("_s_source")).alias("source"),
    )
    # The decoded values leave through a one-row generator. A later filter on
    # ``outcome`` (landed rows, rejects) then tests the computed value; without
    # this boundary the optimizer would push such a filter below the
    # projections and re-derive every field from the JSON inside the filter.
    # Filters on envelope columns (``topic``) still reach the scan.
    return decided.select(*ENVELOPE_COLUMNS, F.inline(F.array(values)))


def outcomes(decoded: DataFrame) -> DataFrame:
    return decoded.select("topic", "kafka_partition", "kafka_offset", "outcome", "reason")


def landed_prices(decoded: DataFrame) -> DataFrame:
    return decoded.filter(
        (F.col("topic") == PRICE_TOPIC) & (F.col("outcome") == "landed")
    ).select("timestamp", "ticker", "price", "volume")


def landed_posts(decoded: DataFrame) -> DataFrame:
    return decoded.filter(
        (F.col("topic") == SENTIMENT_TOPIC) & (F.col("outcome") == "landed")
    ).select("timestamp", "asset_tag", "text_payload", "sentiment_score", "source")


def rejects(decoded: DataFrame) -> DataFrame:
    """Messages that did not land, with their raw bytes and the reason."""
    return decoded.filter(F.col("outcome") != "landed").select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "reason"
    )
