"""The operators applied to the shared tables: each function takes a session and a data folder.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.llm import quality_rules
from gridops.llm.byte_bpe import decode_documents, encode_documents
from gridops.llm.html_text import extract_text
from gridops.llm.labels import remainder
from gridops.llm.licenses import scan_licenses
from gridops.llm.packing import pack, token_pieces
from gridops.llm.quality_classifier import fit_quality, with_statistics
from gridops.llm.secrets import KINDS, scan, spans_text
from gridops.llm.simhash import near_duplicates
from gridops.llm.token_alignment import token_overlaps
from gridops.llm.token_counts import count_tokens
from gridops.llm.toxicity import fit_toxicity
from gridops.llm.vector_search import top_k
from gridops.session import workspace

CUT = 0.3  # scores from here on predict label 1


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of a few MB; by default the byte-level vocabulary of about 50,000 ids."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all other vectors."""
    return top_k(table(spark, sf_dir, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, where, and how many look live or copied."""
    named = lambda spans: F.filter(spans, lambda s: s["kind"] < KINDS.index("token"))
    is_kind = lambda k: lambda s: s["kind"] == k
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    return scan(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count(is_kind(k)).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:3])),
        F.sha2(spans_text(named("spans")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, sf_dir, "pages"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a rule ensemble; a fifth of the documents is never learned from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, sf_dir, "labels"), folds=5, held_out=0)
    scored = with_statistics(docs).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document and whether quality rules keep it."""
    workspace(spark)
    measures = quality_rules.text_measures(table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source"))
    measures = measures.select("row.doc_id", *(c for c in measures.columns if c != "row")).checkpoint()
    return quality_rules.judge(measures, quality_rules.fit_groups(measures)).drop("grp")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    vocabulary = tokenizer_json()
    return decode_documents(encode_documents(table(spark, sf_dir, "documents"), vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy class of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=4, radius=4)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of at most 2048."""
    return pack(token_pieces(table(spark, sf_dir, "documents"), tokenizer_json(), capacity=2048), capacity=2048)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and templates in every document."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by two language models; a quarter of the documents is never learned from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"), folds=4, held_out=2)
    scored = model.score(docs).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How byte-level tokens and sentence pieces overlap in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return token_overlaps(table(spark, sf_dir, "documents"), tokenizer_json(), model)


def document_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and lower-case word tokens of every document, and whether it exceeds a context of 2048."""
    return count_tokens(table(spark, sf_dir, "documents"), tokenizer_json("word_bpe_49k.json"), limit=2048)
