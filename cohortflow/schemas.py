"""Declared schemas of the input logs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_files = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("mimetype", T.StringType()),
]))

INPUTS: dict[str, T.StructType] = {
    "experiments": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("archive", T.IntegerType()),
        T.StructField("date_start", T.LongType()),
        T.StructField("date_end", T.LongType()),
        T.StructField("variations", T.IntegerType()),
        T.StructField("experiment_event_start", T.StringType()),
        T.StructField("configuration", T.StringType()),
        T.StructField("clients", T.StringType()),
        T.StructField("clients_options", T.StringType()),
    ]),
    "experiment_windows": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("date_start", T.LongType()),
        T.StructField("date_end", T.LongType()),
    ]),
    "configuration_edits": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("exp_id", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("configuration", T.StringType()),
    ]),
    "app_events": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("unified_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_account_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rights", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("auth", T.IntegerType()),
        T.StructField("experiment_ids", T.ArrayType(T.LongType())),
        T.StructField("experiment_variations", T.ArrayType(T.IntegerType())),
    ]),
    "web_events": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("unified_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rights", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("auth", T.IntegerType()),
        T.StructField("experiment_ids", T.ArrayType(T.LongType())),
        T.StructField("experiment_variations", T.ArrayType(T.IntegerType())),
        T.StructField("platform", T.IntegerType()),
    ]),
    "subscription_events": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("datetime_next_billing", T.TimestampType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("duration_count", T.IntegerType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("funnel_source", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("unified_id", T.LongType()),
        T.StructField("payment_account_id", T.LongType()),
        T.StructField("usd_price", T.DoubleType()),
        T.StructField("param_keys", T.ArrayType(T.StringType())),
        T.StructField("param_values", T.ArrayType(T.StringType())),
    ]),
    "exit_survey": T.StructType([
        T.StructField("survey_id", T.LongType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("answer", T.IntegerType()),
        T.StructField("other_answer", T.StringType()),
    ]),
    "raw_messages": T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("thread_ts", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot_id", T.StringType()),
        T.StructField("reply_to_ts", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("files", _files),
    ]),
    "chat_users": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("real_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "heartbeats": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}

# Columns shared by the app and web event logs, in the order the exposure jobs use.
EVENT_COLUMNS = ("date", "datetime", "event", "source", "unified_id", "user_id", "item_id", "rights",
                 "country", "auth", "experiment_ids", "experiment_variations")

ENROLMENT = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("unified_id", T.LongType()),
    T.StructField("variation", T.IntegerType()),
    T.StructField("exp_start_dt", T.LongType()),
    T.StructField("rights", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("payment_account_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("auth", T.IntegerType()),
])

# A person's first exposure of a day, as the first-exposure jobs return it.
FIRST_EXPOSURE = T.StructType([
    T.StructField("dt", T.DateType()),
    *[f for f in ENROLMENT.fields if f.name not in ("exp_id", "client", "segment")],
])

_SCOPE = [T.StructField("exp_id", T.LongType()), T.StructField("client", T.StringType()), T.StructField("segment", T.StringType())]

# Significance results: one row per scope, date, metric and test variation.
RESULTS = T.StructType([
    *_SCOPE,
    T.StructField("dt", T.DateType()),
    T.StructField("metric", T.StringType()),
    T.StructField("variation_pair", T.StringType()),
    T.StructField("control_variation", T.IntegerType()),
    T.StructField("test_variation", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ("mean_0", "mean_1", "mean_diff", "lift", "ci_low", "ci_high", "pvalue")],
    *[T.StructField(c, T.StringType()) for c in ("numerator", "denominator", "variance", "distribution", "percentage")],
])

# Cumulative measures in long form.
STATISTICS = T.StructType([
    *_SCOPE,
    T.StructField("dt", T.DateType()),
    T.StructField("variation", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

MESSAGE_LOG = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_type", T.StringType()),
    T.StructField("thread_ts", T.StringType()),
    T.StructField("message_ts", T.StringType()),
    T.StructField("message_dt", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("is_bot", T.IntegerType()),
    T.StructField("bot_user_id", T.StringType()),
    T.StructField("reply_to_message_ts", T.StringType()),
    T.StructField("text_encrypted", T.StringType()),
    T.StructField("text_sha256", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("month", T.StringType()),
])


class SchemaError(ValueError):
    """A table lacks a column an operator needs, or holds it with the wrong type."""


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks any of ``columns``."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def conform_to(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns in order, casting each to its declared type."""
    require_columns(df, schema.fieldNames(), table)
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
