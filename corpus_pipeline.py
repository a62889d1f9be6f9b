"""Clean a text corpus and lay it out for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables, and returns
a DataFrame. Between stages the documents are written as Parquet, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.decontaminate import decontaminate
from opsframe.llm.near_duplicates import drop_near_duplicates
from opsframe.llm.packing import pack, token_pieces
from opsframe.llm.quality import keep_good, train_quality_model
from opsframe.session import scratch_path
from opsframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad text."""
    return keep_good(docs, train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, at least 80 percent alike."""
    return drop_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of documents, and drop documents that are mostly such passages."""
    cleaned = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 4096 tokens, beside the token ids themselves.

    The ids of one ``sequence_id`` in order of ``offset`` are a whole training sequence.
    """
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
