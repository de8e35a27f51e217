"""The text operators with their production settings, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import read_table
from .byte_pairs import decoded, encode_documents
from .exact_dedup import copy_groups
from .fingerprints import follow_documents
from .fit_packing import pack_best_fit
from .inputs import documents
from .private_data import KINDS, all_spans, listed, private_spans
from .quality import THRESHOLD, held_out, quality_score, train_quality
from .site_lines import drop_site_lines
from .tier_packing import pack_tiers
from .token_counts import length_histogram, limit_totals


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of equal texts and whether it stays."""
    return copy_groups(documents(spark, folder), carry=["doc_id"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed id matrices."""
    return pack_best_fit(documents(spark, folder))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return limit_totals(length_histogram(documents(spark, folder)))


def site_text(spark: SparkSession, folder: str) -> DataFrame:
    """Page texts without the boilerplate of their sites."""
    return drop_site_lines(read_table(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack_tiers(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = documents(spark, folder)
    forest = train_quality(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(F.col("text"), forest).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited version and to the next."""
    return follow_documents(documents(spark, folder))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document."""
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return private_spans(documents(spark, folder)).withColumn("every", all_spans()).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("every").alias("spans"), F.size("added").alias("n_added"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    return encode_documents(documents(spark, folder)).select(
        "doc_id", F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded(F.col("token_ids")), 256).alias("decoded_sha256"))
