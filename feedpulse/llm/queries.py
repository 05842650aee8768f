"""The operators applied to whole tables with production settings, each as a
function of the session and the folder that holds <table>.parquet."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.bpe_codec import encode_and_decode
from feedpulse.llm.exact_search import highest_products
from feedpulse.llm.hidden_markov import score_texts
from feedpulse.llm.keys import with_numbers
from feedpulse.llm.main_text import extract_main_text
from feedpulse.llm.neighbour_graph import near_vectors
from feedpulse.llm.personal_data import KINDS, find_personal_data, written
from feedpulse.llm.quality_votes import judge_quality
from feedpulse.llm.repeated_passages import without_repeats
from feedpulse.llm.shingle_join import similar_groups
from feedpulse.llm.source_mix import mix_sources
from feedpulse.llm.token_alignment import align_tokens
from feedpulse.llm.token_counts import count_tokens
from feedpulse.llm.vector_codes import encode_vectors, learn_codebooks


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by the Jaccard similarity of their 4-word shingles."""
    groups = similar_groups(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of sources by weights 5, 2, 1 takes."""
    mix = mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), most=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality filter for every document."""
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judge_quality(_table(spark, data_dir, "documents")).select("doc_id", *base, "kept", "probability")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 35 and more words that occur elsewhere leave of each document."""
    kept = without_repeats(_table(spark, data_dir, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of at least 0.9."""
    return near_vectors(_table(spark, data_dir, "embeddings"), least=0.9)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the language model, a tenth held out."""
    return score_texts(_table(spark, data_dir, "documents"), folds=10)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = count_tokens(_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind, and where it is."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_and_decode(_table(spark, data_dir, "documents"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    found = align_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    rows = _table(spark, data_dir, "embeddings")
    return highest_products(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight parts, with its error and its label's."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = learn_codebooks(rows, positions=8, entries=16, rounds=6, scale=4096)
    codes = encode_vectors(rows, books, scale=4096).withColumn("_label", F.struct("label"))
    totals = codes.groupBy("_label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_numbers(codes, totals, "_label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
