"""Each operator over the whole tables of a folder: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import personal_data
from ledgerline.llm.collocations import mine_collocations
from ledgerline.llm.exact_dedup import exact_copies
from ledgerline.llm.language_id import fit_languages, identify_languages
from ledgerline.llm.line_dedup import drop_shared_lines, kept_text
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.passages import repeated_passages
from ledgerline.llm.piece_coder import PieceModel, encode_pieces
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.url_filter import judge_urls

# Verdict, host and path of each rule; a rule covers subdomains, and the longest one wins.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def default_piece_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones that are not held out."""
    docs = read_documents(spark, source_dir)
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("similarity").alias("score"), "accepted")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, and terms that reveal it."""
    found = personal_data.find_personal_data(read_documents(spark, source_dir))
    counts = [personal_data.count_kind(F.col("protected"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return (found.select("doc_id", *counts, personal_data.as_text(F.col("protected")).alias("base"),
                         F.size("terms").cast("bigint").alias("n_term"), personal_data.as_text(F.col("terms")).alias("more"))
            .select("doc_id", *[f"n_{k}" for k in personal_data.KINDS], "n_term", F.sha2("base", 256).alias("base_sha256"),
                    F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("more", F.lit(""))).alias("spans")))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read_documents(spark, source_dir)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_copies(docs.withColumn("text_sha256", digest), carry=["doc_id", "text_sha256"])


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place among eight shards, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, source_dir).select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                                    F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 8).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                                                   "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_passage_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that several documents share, with the one occurrence that stays."""
    return repeated_passages(read_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(read_documents(spark, source_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of texts linked by similar sets of word shingles."""
    return jaccard_components(read_documents(spark, source_dir))


def piece_ids(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to its text."""
    model = PieceModel.load(model_file or default_piece_model())
    coded = encode_pieces(read_documents(spark, source_dir), model, check="round_trip")
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "round_trip")


def kept_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to later ones that share them, and the hash of what stays."""
    found = drop_shared_lines(read_documents(spark, source_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"), "keep")


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most beyond chance."""
    return mine_collocations(read_documents(spark, source_dir))
