"""The operators of this package applied to whole tables, as jobs of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.decontaminate import contaminated_spans
from opsframe.llm.fill_in_middle import fill_in_middle, restore_texts
from opsframe.llm.html_text import extract_text
from opsframe.llm.licenses import find_licenses
from opsframe.llm.near_duplicates import near_duplicates
from opsframe.llm.packing import pack, token_pieces
from opsframe.llm.product_codes import compress_vectors
from opsframe.llm.quality import score_quality, train_quality_model
from opsframe.llm.token_files import read_token_files, write_token_files
from opsframe.llm.url_filters import judge_urls
from opsframe.llm.vector_search import nearest_neighbours
from opsframe.llm.warc import read_warc, write_warc
from opsframe.session import scratch_path
from opsframe.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 percent alike, and keep the first of each group."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return near_duplicates(docs, width=3, percent=85).drop("text_key")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Report for every document how many of its words stand inside ten-word windows of test items, and of which items."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = contaminated_spans(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The word tokenizer's file in ``tokenizer_dir``, or in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and report each piece's place and the checksum of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_file(tokenizer_dir))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model that never saw the marks of the held-out quarter of documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_quality_model(docs, read_table(spark, root, "labels"), ~held_out)
    return score_quality(docs, model, score="score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and report what the archives hold for each page."""
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path, F.col("html"))
    number = lambda uri: F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_warc(spark, path).filter("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


# Hosts with the start of a path, and what to do with their pages: commercial sites stay, some language sections go.
SITE_RULES = "VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')"


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by the site rules; pages that no rule fits are allowed."""
    rules = spark.sql(f"SELECT * FROM {SITE_RULES} AS rules(host, path, verdict)")
    return judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), rules).drop("url")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice found in the documents, with its place and likeness."""
    return find_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, root, "pages"))


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, and report from the files where each document's ids start, how many there are and their checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), path, tokenizer_file(tokenizer_dir))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, and prove by checksum that each can be put back."""
    made = fill_in_middle(read_table(spark, root, "documents", ["doc_id", "text"]))
    return restore_texts(made).drop("text")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding by four entries of learned codebooks, with its error and that of all embeddings with its label."""
    coded, digest = compress_vectors(read_table(spark, root, "embeddings"))
    coded = coded.checkpoint()
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
