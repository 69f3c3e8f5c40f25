"""From raw documents to a training set of piece ids.

``run`` applies the stages in turn; each reads what the one before has written.
All but the last return the columns of ``documents``: doc_id, text, lang, source, n_chars.
Other columns are dropped at the start of each stage, so their names cannot clash.
Each row is judged on its own, also when its doc_id is null or repeats another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import exact_copies
from ledgerline.llm.jobs import default_piece_model, read_documents
from ledgerline.llm.language_id import fit_languages, identify_languages
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.piece_coder import PieceModel, encode_pieces
from ledgerline.llm.storage import join_groups, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a unique ``_key``, stored so that it stays the same in every read."""
    return stored(docs.select(*COLUMNS).withColumn("_key", F.monotonically_increasing_id()), "keyed")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every learnt language; without any label all with letters stay."""
    docs = docs.select(*COLUMNS)
    usable = docs.where(F.col("text").rlike(r"\p{L}"))
    if usable.where("lang IS NOT NULL").isEmpty():
        return usable
    return identify_languages(docs, fit_languages(docs), carry=COLUMNS).where("accepted").select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the row with the largest doc_id."""
    return exact_copies(docs.select(*COLUMNS), carry=COLUMNS).where("kept").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents linked by similar shingle sets keep the one with the smallest doc_id; null counts as the largest."""
    docs = _keyed(docs)
    groups = stored(jaccard_components(docs, id_col="_key").select("_key", "component_id"), "groups")
    # Only groups of several rows have a row whose key is not the group's.
    several = groups.where("component_id <> _key").select("component_id").distinct()
    members = join_groups(groups, several, "component_id").join(docs.select("_key", "doc_id"), "_key")
    stays = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("stays"))
    extra = join_groups(members, stays, "component_id").where("_key <> stays").select("_key")
    return docs.join(extra, "_key", "left_anti").select(*COLUMNS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    docs = _keyed(docs)
    repeats = stored(mix_sources(docs, carry=["_key"]).select("_key", "repeats").where("repeats > 0"), "repeats")
    return (docs.join(repeats, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(*COLUMNS))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text."""
    coded = encode_pieces(docs.select(*COLUMNS), PieceModel.load(default_piece_model()), carry=["doc_id", "lang", "source"])
    return coded.withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_weight),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
