"""Message format: a JSON object with ``series``, ``timestamp`` (epoch seconds) and ``value``.

In the string dialect all three are strings; in the numeric dialect the last two are numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

from gaugeline.functions.numbers import parse_epoch_seconds, parse_integer
from gaugeline.functions.time import MINUTE, period_start
from gaugeline.operators.spread import with_columns_once

DIALECTS = ("numeric", "string")

# Fast path: nearly all messages use the producers' layout, with no escapes and plain numbers.
# Parsing these with a regex is several times faster than using the JSON parser.
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_PLAIN_SERIES = r'"series": ?("[^"\\\x00-\x1f]*+")'
_PLAIN_TIME, _PLAIN_VALUE = (
    f'"{key}": ?({_PLAIN_NUMBER}|"{_PLAIN_NUMBER}")' for key in ("timestamp", "value")
)
_PLAIN_MESSAGE = (
    rf"^\{{(?:{_PLAIN_SERIES}, ?{_PLAIN_TIME}|{_PLAIN_TIME}, ?{_PLAIN_SERIES})"
    rf", ?{_PLAIN_VALUE}\}}\z"
)

# A JSON string (group 1, without its quotes) or a JSON number that is not used as a key (group 2).
_STRING_OR_NUMBER = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"?'
    r"|(?<!\d)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
_ENVELOPE_SCHEMA = (
    "items ARRAY<STRUCT<`|series`: STRING, `|timestamp`: STRING, `|value`: STRING, last: BOOLEAN>>,"
    " malformed STRING"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse(payload_col: str) -> Column:
    """Parse a JSON payload, preserving types and precision and detecting trailing content.

    With a string schema, ``from_json`` can't distinguish 5 from "5" and converts decimals through a
    double. To avoid this, tokens are first tagged by type: ``"x"`` becomes ``"|x"`` and ``5``
    becomes ``"5|"``. Spark also ignores anything after the first value, so the payload is wrapped
    in an array ending with a ``last`` sentinel. The sentinel is the second item only if the payload
    is exactly one value, and no payload can forge it because its key is untagged.
    """
    tagged = regexp_replace(payload_col, _STRING_OR_NUMBER, '"$2|$1"')
    envelope = concat(lit('{"items":['), tagged, lit(',{"last":true}]}'))
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _json_text(key: str, plain_pattern: str) -> Column:
    """Extract a number or string field as text, with strings quoted; null for other types."""
    field = f"_fields.`|{key}`"
    untagged = expr(f"""
        CASE WHEN startswith({field}, '|') THEN concat('"', substr({field}, 2), '"')
             WHEN endswith({field}, '|') THEN substring_index({field}, '|', 1) END
    """)
    matched = regexp_extract("payload", plain_pattern, 1)
    return when(col("_is_plain"), matched).otherwise(untagged)


def _unquote_sql(field: str) -> str:
    return (
        f"if(startswith({field}, '\"'), substr({field}, 2, length({field}) - 2), NULL)"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` and add the columns ``series, ts, value, dialect, failed_at``.

    ``failed_at`` names the first failed check ('json', 'series', 'timestamp' or 'value') and is
    null for valid messages. Malformed payloads never fail the job. Supports streaming DataFrames.
    """
    single_object = expr("""
        CASE WHEN _parsed.malformed IS NULL AND size(_parsed.items) = 2
              AND get(_parsed.items, 1).last THEN get(_parsed.items, 0) END
    """)
    raw_fields = (
        messages.withColumn("_is_plain", col("payload").rlike(_PLAIN_MESSAGE))
        .withColumn("_parsed", when(~col("_is_plain"), _parse("payload")))
        .withColumn("_fields", single_object)
        .select(
            *messages.columns,
            expr("_is_plain OR _fields IS NOT NULL AS _is_object"),
            _json_text("series", _PLAIN_SERIES).alias("_series"),
            _json_text("timestamp", _PLAIN_TIME).alias("_time"),
            _json_text("value", _PLAIN_VALUE).alias("_value"),
        )
        .selectExpr(
            "* EXCEPT (_time, _value)",
            f"coalesce(trim({_unquote_sql('_time')}), _time) AS _time",
            f"coalesce(trim({_unquote_sql('_value')}), _value) AS _value",
            """int(startswith(_time, '"')) + int(startswith(_value, '"')) AS _quoted""",
        )
    )
    typed = with_columns_once(
        raw_fields,
        series=expr(_unquote_sql("_series")),
        ts=parse_epoch_seconds("_time"),
        value=parse_integer("_value"),
        dialect=expr("elt(_quoted + 1, 'numeric', 'mixed', 'string')"),
    )
    failed_at = """CASE WHEN _is_object IS NOT TRUE THEN 'json' WHEN series IS NULL THEN 'series'
                        WHEN ts IS NULL THEN 'timestamp' WHEN value IS NULL THEN 'value' END"""
    decoded_cols = [
        "series",
        "ts",
        "value",
        "dialect",
        expr(failed_at).alias("failed_at"),
    ]
    return typed.select(*messages.columns, *decoded_cols)


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid messages, and drop ``msg_key`` and ``dialect``."""
    payload = expr("if(failed_at IS NULL, NULL, payload)")
    return decoded.withColumn("payload", payload).drop("msg_key", "dialect")


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the messages that decoded to a valid reading."""
    return decoded.where("failed_at IS NULL")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return each distinct invalid message with its failed check and delivery count."""
    failures = decoded.where("failed_at IS NOT NULL")
    return failures.groupBy("msg_id", "topic", "payload", "failed_at").agg(
        count("*").alias("deliveries")
    )


def build_payload(timestamp: Column, value: Column) -> Column:
    """Serialize the row's ``series`` and the given fields into a JSON ``payload`` column."""
    fields = struct("series", timestamp.alias("timestamp"), value.alias("value"))
    return to_json(fields).alias("payload")


def encode(readings: DataFrame, dialect: str = "numeric") -> DataFrame:
    """Add a JSON ``payload`` column encoding ``series, ts, value`` with microsecond precision."""
    if dialect not in DIALECTS:
        raise ValueError(
            f"unknown dialect {dialect!r}; choose from {', '.join(DIALECTS)}"
        )
    fields = [expr("cast(unix_micros(ts) AS DECIMAL(19, 0)) * 0.000001"), col("value")]
    if dialect == "string":
        fields = [field.cast("string") for field in fields]
    return readings.select("*", build_payload(*fields))


def decode_numeric(messages: DataFrame) -> DataFrame:
    """Decode numeric-dialect payloads produced by :func:`encode`, without validation."""
    fields = from_json(
        "payload", "series STRING, timestamp DECIMAL(19, 6), value BIGINT"
    )
    return messages.withColumn("fields", fields).selectExpr(
        "fields.series",
        "timestamp_seconds(fields.timestamp) AS ts",
        "fields.value",
        "payload",
    )


def topic_health(decoded: DataFrame) -> DataFrame:
    """Compute volume, delivery, rejection and dialect metrics per topic and arrival minute."""
    distinct_messages = decoded.groupBy(
        "msg_id",
        "topic",
        period_start("arrived_at", MINUTE).alias("minute_start"),
        expr("coalesce(octet_length(payload), 0)").alias("bytes"),
        expr("if(failed_at IS NULL, dialect, 'rejected')").alias("kind"),
    ).count()
    return distinct_messages.groupBy("topic", "minute_start").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        expr("count_if(kind = 'rejected') AS rejected"),
        expr("count_if(kind = 'string') AS string_dialect"),
        expr("count_if(kind = 'numeric') AS numeric_dialect"),
        expr("count_if(kind = 'mixed') AS mixed_dialect"),
    )
