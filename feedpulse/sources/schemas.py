"""Declared schemas of the logs, dimension tables and stored outputs.

Inputs are checked by name and type before any job reads them: a missing
required column or a column of an incompatible type raises ``SchemaError``.
Integral columns may arrive narrower than declared and timestamps without a
zone (read as UTC); both are widened.  Columns beyond the declared ones pass
through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """An input table does not match its declared schema."""


@dataclass(frozen=True)
class TableSchema:
    name: str
    required: tuple[T.StructField, ...]
    optional: tuple[T.StructField, ...] = field(default_factory=tuple)

    @property
    def struct(self) -> T.StructType:
        return T.StructType(list(self.required) + list(self.optional))

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.required + self.optional]


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


FEED_ACTIONS = TableSchema(
    "feed_actions",
    required=(
        _f("time", T.TimestampType()),
        _f("user_id", T.LongType()),
        _f("action", T.StringType()),
        _f("gender", T.IntegerType()),
        _f("age", T.IntegerType()),
        _f("os", T.StringType()),
        _f("source", T.StringType()),
    ),
    optional=(_f("exp_group", T.IntegerType()),),
)

MESSAGE_ACTIONS = TableSchema(
    "message_actions",
    required=(
        _f("time", T.TimestampType()),
        _f("user_id", T.LongType()),
        _f("receiver_id", T.LongType()),
        _f("gender", T.IntegerType()),
        _f("age", T.IntegerType()),
        _f("os", T.StringType()),
        _f("source", T.StringType()),
    ),
)

USER_PROFILES = TableSchema(
    "user_profiles",
    required=(
        _f("user_id", T.LongType()),
        _f("signup_time", T.TimestampType()),
        _f("gender", T.IntegerType()),
        _f("age", T.IntegerType()),
        _f("os", T.StringType()),
        _f("source", T.StringType()),
        _f("exp_group", T.IntegerType()),
    ),
)

THREAD_MESSAGES = TableSchema(
    "thread_messages",
    required=(
        _f("message_id", T.LongType()),
        _f("sent_time", T.TimestampType()),
        _f("user_id", T.LongType()),
        _f("receiver_id", T.LongType()),
        _f("reply_to", T.LongType()),
        _f("read_time", T.TimestampType()),
    ),
)

EXPERIMENTS = TableSchema(
    "experiments",
    required=(
        _f("experiment_id", T.LongType()),
        _f("title", T.StringType()),
        _f("kind", T.StringType()),
        _f("control_group", T.IntegerType()),
        _f("test_group", T.IntegerType()),
        _f("start_date", T.DateType()),
        _f("end_date", T.DateType()),
        _f("target_metric", T.StringType()),
    ),
)

AD_CAMPAIGNS = TableSchema(
    "ad_campaigns",
    required=(
        _f("campaign_id", T.LongType()),
        _f("name", T.StringType()),
        _f("channel", T.StringType()),
        _f("source", T.StringType()),
        _f("start_date", T.DateType()),
        _f("end_date", T.DateType()),
        _f("budget", T.DoubleType()),
    ),
    optional=(_f("target_os", T.StringType()),),
)

# The stored daily slices table: one partition per event_date.
SLICES = T.StructType(
    [
        _f("event_date", T.DateType()),
        _f("dimension", T.StringType()),
        _f("dimension_value", T.StringType()),
        _f("views", T.LongType()),
        _f("likes", T.LongType()),
        _f("messages_received", T.LongType()),
        _f("messages_sent", T.LongType()),
        _f("users_received", T.LongType()),
        _f("users_sent", T.LongType()),
    ]
)

# Stored user-day activity of both services: one partition per event_date.
ACTIVITY = T.StructType(
    [
        _f("event_date", T.DateType()),
        _f("service", T.StringType()),
        _f("user_id", T.LongType()),
        _f("views", T.LongType()),
        _f("likes", T.LongType()),
        _f("messages", T.LongType()),
        _f("ios", T.BooleanType()),
        _f("android", T.BooleanType()),
        _f("ads", T.BooleanType()),
        _f("organic", T.BooleanType()),
    ]
)

# The outbox that replaces chat delivery: one partition per run_id.
OUTBOX = T.StructType(
    [_f("run_id", T.StringType()), _f("kind", T.StringType()), _f("text", T.StringType())]
)

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if type(actual) is type(declared):
        return True
    a, d = _INTEGRAL_RANK.get(type(actual)), _INTEGRAL_RANK.get(type(declared))
    if a is not None and d is not None:
        return a <= d
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampNTZType, T.DateType))
    if isinstance(declared, T.DoubleType):
        return isinstance(actual, (T.FloatType, T.DecimalType)) or type(actual) in _INTEGRAL_RANK
    return False


def check_schema(actual: T.StructType, schema: TableSchema) -> None:
    """Raise ``SchemaError`` unless ``actual`` carries every required column
    with a compatible type, and any optional column it has is compatible too."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in schema.required:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    for f in schema.optional:
        if f.name in have and not _compatible(have[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{schema.name}: " + "; ".join(problems))


def conform(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Check ``df`` against ``schema`` and return it with the declared columns
    first, in declared order and types, followed by any extra columns.

    A missing optional column is supplied as NULL.  No row is filtered,
    trimmed, recased or deduplicated.
    """
    check_schema(df.schema, schema)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.required + schema.optional:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif type(have[f.name]) is type(f.dataType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    declared = set(schema.columns)
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)
