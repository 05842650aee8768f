"""Readers for the event logs and dimension tables, batch and streaming.

Every reader checks the declared schema before returning, so a job fails at
the scan rather than producing empty or partial results.  Readers stay lazy:
filters and projections applied later reach the Parquet scan as pushed
filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import use_utc
from feedpulse.sources.schemas import (
    AD_CAMPAIGNS,
    EXPERIMENTS,
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    THREAD_MESSAGES,
    USER_PROFILES,
    TableSchema,
    conform,
)


#: File streams pass over nothing by default: a hundred years.
ANY_AGE = "36500d"


def _read(spark: SparkSession, path: str, schema: TableSchema, fmt: str) -> DataFrame:
    use_utc(spark)
    return conform(spark.read.format(fmt).load(path), schema)


def scan_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Feed log: one row per view or like, declared columns first."""
    return _read(spark, path, FEED_ACTIONS, fmt)


def scan_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Message log: one row per message sent, declared columns first."""
    return _read(spark, path, MESSAGE_ACTIONS, fmt)


def scan_threads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Messages in marked threads: who answered which message, and when it was read."""
    return _read(spark, path, THREAD_MESSAGES, fmt)


def scan_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """User profiles: one row per registered user."""
    return _read(spark, path, USER_PROFILES, fmt)


def scan_experiments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Experiment registry: one row per experiment."""
    return _read(spark, path, EXPERIMENTS, fmt)


def scan_campaigns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Paid campaigns: one row per campaign."""
    return _read(spark, path, AD_CAMPAIGNS, fmt)


def _stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: TableSchema,
    fmt: str,
    max_files: int | None,
    max_age: str,
) -> DataFrame:
    use_utc(spark)
    # A file source needs its schema up front: take it from the files' own
    # metadata, check it, and then read every later file with that schema.
    file_schema = spark.read.format(fmt).option("pathGlobFilter", pattern).load(folder).schema
    reader = spark.readStream.format(fmt).schema(file_schema).option("pathGlobFilter", pattern)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.option("maxFileAge", max_age).load(folder), schema)


def table_files(path: str) -> str:
    """The files of a table as the ``folder`` of a stream, be the table one file or a
    folder of them: a stream takes a single file only where a pattern names it."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    fmt: str = "parquet",
    max_files: int | None = None,
    max_age: str = ANY_AGE,
) -> DataFrame:
    """The feed log as a stream of files matching ``pattern`` that land in ``folder``.
    Every file is taken, however late it arrives, unless it is older than the newest by
    ``max_age``; the stream's checkpoint remembers the files of that time."""
    return _stream(spark, folder, pattern, FEED_ACTIONS, fmt, max_files, max_age)


def stream_messages(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    fmt: str = "parquet",
    max_files: int | None = None,
    max_age: str = ANY_AGE,
) -> DataFrame:
    """The message log as a stream of files matching ``pattern`` that land in ``folder``,
    taken as by ``stream_feed``."""
    return _stream(spark, folder, pattern, MESSAGE_ACTIONS, fmt, max_files, max_age)
