"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then those that fail quality rules, then all but one of each group of near copies.
Secrets in the rest are masked, and what is left is tokenised and packed. Each stage is written as
Parquet in the shared checkpoint folder before the next one reads it, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.llm import queries
from gridops.llm.packing import pack, token_pieces
from gridops.llm.quality_rules import apply_rules
from gridops.llm.secrets import redact
from gridops.llm.simhash import drop_near_duplicates
from gridops.llm.toxicity import fit_toxicity
from gridops.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on all labels of these documents, find ordinary.

    A null or empty text counts as ordinary unless most labelled texts are toxic; repeated rows are judged alike.
    """
    model = fit_toxicity(docs, queries.table(spark, sf_dir, "labels"), held_out=None)
    return model.score(docs, into="_toxicity").where(F.col("_toxicity") < queries.CUT).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_rules(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, words=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and lengths brought up to date."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(token_pieces(docs, queries.tokenizer_json()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
