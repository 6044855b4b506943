"""Entry functions: each applies one operator to the tables of a folder.

``tables_dir`` holds ``documents``, ``embeddings``, ``benchmark`` and
``labels`` as ``<table>.parquet``. Intermediate tables go to the shared folder
that the session's ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm import (
    decontaminate,
    language_model,
    lines,
    minhash,
    packing,
    personal_data,
    pieces,
    quality,
    records,
    toxicity,
    vectors,
    whitening,
)
from kelp.session import work_dir
from kelp.sources import table_path

END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 512 to 8192 tokens."""
    return packing.pack_documents(docs, measure=records.token_lengths(tokenizer_file()))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 512 to 8192 tokens."""
    return pack_tokens(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and the one that is kept."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents")).drop("row")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token ids in binary files; one row per record read back from them."""
    index = records.write_records(table(spark, tables_dir, "documents"), tokenizer_file(), work_dir(spark, "token_records"), END_ID)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with each group of similar lines kept once."""
    return lines.drop_repeated_lines(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links, component, and whether it is kept."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the similarity."""
    return decontaminate.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a language model of the corpus."""
    return language_model.language_scores(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data(table(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SentencePiece ids each document has, and hashes of the ids and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    decoded = pieces.encode_pieces(table(spark, tables_dir, "documents"), model, decoded=True)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of each embedding."""
    return whitening.whitened_components(table(spark, tables_dir, "embeddings"))
