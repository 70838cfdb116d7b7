"""Corpus jobs over a folder of source tables: each takes ``(spark, source_dir)`` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import language, near_copies, passages, strings, token_files, vector_search, whitening
from tillstar.llm.decontamination import find_items
from tillstar.llm.mixing import plan_mix
from tillstar.llm.sharding import shuffle_into_shards
from tillstar.llm.url_filter import judge_urls

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: 1.5 times the corpus, weighted 3, 1 and 2 in turn."""
    planned = plan_mix(_table(spark, source_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, source_dir, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item of which a document holds at least four fifths of the five-word shingles."""
    return find_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block each page, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), rules).drop("url")


def write_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids written to seekable files and read back: place, number and checksum.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` on every executor; it defaults to the variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(token_files.write_token_files(_table(spark, source_dir, "documents"), tokenizer))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the others test the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, source_dir, "documents")
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector among all others."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def near_copy_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near copies (four fifths of their five-word shingles in common) and number of links."""
    return near_copies.near_copies(_table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that a lower document has too."""
    left = passages.remove_repeated_passages(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that start earlier in the corpus."""
    left = strings.remove_repeated_strings(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's value on each of the 32 leading components, scaled to variance one: a row a component."""
    table = _table(spark, source_dir, "embeddings")
    vectors = table.select("vec_id", F.transform(vector_search.quantized(F.col("embedding"), 64), lambda x: x + 1_000_000).alias("vector"))
    vectors = whitening.usable(vectors)
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    return whitening.whiten(vectors, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
