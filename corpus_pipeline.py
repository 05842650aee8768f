"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables; its result is stored and read back as the next one's
documents.  All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.bpe_codec import encode_and_decode
from feedpulse.llm.keys import with_keys, with_numbers
from feedpulse.llm.personal_data import find_personal_data, masked
from feedpulse.llm.quality_votes import judge_quality
from feedpulse.llm.shingle_join import similar_groups
from feedpulse.llm.source_mix import mix_sources
from feedpulse.session import fresh_subdir


def _with_row(docs: DataFrame) -> DataFrame:
    """The hash of id and text under which the operators return their findings."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality votes reject."""
    rejected = judge_quality(docs).where("not kept").select(F.col("row").alias("_row"))
    return with_keys(_with_row(docs), rejected, "_row", "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps, of documents alike in their 5-word shingles, one with the lowest id.
    Of rows that repeat both id and text one stays."""
    found = similar_groups(docs, shingle_words=5, percent=80).select(F.col("row").alias("_row"), "n_shingles", "kept").checkpoint()
    left = with_keys(_with_row(docs), found.where("not kept").select("_row"), "_row", "left_anti")
    repeated = found.where("kept and n_shingles > 0").groupBy("_row").count().where("count > 1").select("_row").checkpoint()
    once = with_keys(left, repeated, "_row", "left_anti").select(*docs.columns)
    return once.union(with_keys(left, repeated, "_row").dropDuplicates(["_row"]).select(*docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; n_chars follows the text."""
    found = find_personal_data(docs).where(F.size("spans") > 0)
    found = found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"]).checkpoint()
    rows = _with_row(docs)
    clean = with_keys(rows, found.select("_row"), "_row", "left_anti").select(*docs.columns)
    touched = with_keys(rows, found.select("_row"), "_row").join(found, "_row")
    touched = touched.withColumn("text", masked(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        touched = touched.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.union(touched.select(*docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats each document as often as the mix of sources takes it."""
    times = mix_sources(docs, weights=(5, 2, 1), most=3).groupBy(F.col("row").alias("_row")).agg(F.max("times").cast("int").alias("_times"))
    rows = with_numbers(_with_row(docs), times.where("_times > 0"), "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_and_decode(docs).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_documents),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
