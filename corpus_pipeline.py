"""Prepares a corpus for training: from raw documents to token ids, in stages that persist their result.

Each stage takes the documents that the one before has left and returns those that it keeps, with the same
columns; the last one adds ``token_ids``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterflow import session
from rosterflow.llm import byte_bpe, language_id, mixing, near_duplicates, secret_scan

#: Documents whose language is less certain than this are dropped, as are those without any letter.
LEAST_LANGUAGE_SCORE = 0.3
#: Size of the batches of texts that Python workers get at a time.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Bound batches by bytes, as a number of rows says little about texts of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language that the corpus names, or only those without letters if it names none."""
    _bound_batches(spark)
    model = language_id.fit(docs)
    if model is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    guessed = language_id.predict(docs, model)
    return guessed.where(guessed["lang_score"] >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _bound_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets within the texts."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to meet its target weight."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    _bound_batches(spark)
    return byte_bpe.encode_texts(docs, byte_bpe.default_ranks())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; their results stay in the shared folder of the session."""
    folder = f"{session.shared_folder(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
