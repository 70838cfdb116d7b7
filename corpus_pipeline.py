"""From raw documents to training data: five stages, each stored before the next one reads it.

``python corpus_pipeline.py SOURCE_DIR`` runs them over a folder that holds ``documents.parquet`` and
``benchmark.parquet``. Token files need the folder of ``byte_bpe_50k.json`` in the variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import decontamination, language, mixing, near_copies, token_files
from tillstar.session import checkpoint_root

# Shorter texts have too few n-grams for a language to be ruled out.
JUDGED_LENGTH = 50


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts, texts without a letter, and texts of
    ``JUDGED_LENGTH`` characters or more that are like none of the languages that the labels teach.

    Documents without any language label teach no language; then all texts with a letter stay.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    # Columns of the documents may have the names of the prediction's: they travel under others.
    names = {c: c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)}
    found = language.identify(docs.select(*[F.col(c).alias(name) for c, name in names.items()]), model, model.guess)
    known = (F.col("lang_pred") != language.UNKNOWN) & (~F.col("ambiguous") | (F.length("text") < JUDGED_LENGTH))
    return found.where(known).select(*[F.col(name).alias(c) for c, name in names.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the lowest id, of each class of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice is there twice."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return what they hold of each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
