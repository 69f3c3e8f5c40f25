"""Mixes of sources by weight: capped water-filling, then whole and fractional repetitions of documents."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.positions import positions_in_group
from ledgerline.llm.storage import join_groups, stored
from ledgerline.operators.ranking import with_positions


def word_count(text: Column) -> Column:
    """Runs of non-space characters; null has none."""
    # Without other characters, the words are the blanks left plus one.
    packed = F.trim(F.regexp_replace(text.cast("string"), r"[\x20\x09-\x0D]+", " "))
    blanks = F.octet_length(packed) - F.octet_length(F.translate(packed, " ", ""))
    return F.coalesce(F.when(packed == "", 0).otherwise(blanks + 1), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """``sources`` (weight, cap) with ``target``: ``total`` shared by weight, none above its cap.

    Each pass clamps the sources that their share would overfill and shares the rest
    anew among the others, until none is above. Only sums come to the driver.
    """
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        caps, weights = sources.agg(F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
                                    F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        raised = (total - caps) / weights if weights else inf
        if raised <= level * (1 + 1e-12):
            break
        level = raised
        if level == inf:
            break
    share = F.col("cap") if level == inf else F.least("cap", F.col("weight") * level)
    return sources.withColumn("target", share.cast("double"))


def _extra_documents(classes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size class of one source repeat once more; what rounding leaves goes to the next smaller class."""
    classes = classes.sort_values("size_class", ascending=False)
    extra, owed = [], 0.0
    for docs, words, part in zip(classes["docs"], classes["words"], classes["part"]):
        owed += part * words
        taken = min(docs, max(0, round(owed * docs / words))) if words else 0
        owed -= taken * words / docs
        extra.append(taken)
    return classes.assign(extra=extra)[["source_key", "size_class", "extra"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 7,
                carry: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs``: id, ``carry`` columns, ``size`` in words, ``source_size``, its source's ``target`` and ``repeats``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words; none gets more than ``epochs`` times its own. A source
    with target / size = 1.4 takes each document once and 40% of them twice: the
    seeded choice is made within narrow size classes, so a source's words come near
    its target even when few documents hold most of them. Null texts have size 0.
    Reruns agree. An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    size = word_count(F.col(text_col))
    rows = stored(docs.select(F.col(id_col).alias("_id"), *carry, source.alias("source_key"), size.alias("size"))
                  .withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int")), "sizes")
    by_class = stored(rows.groupBy("source_key", "size_class")
                      .agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words")), "classes")
    sources = by_class.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = with_positions(sources.withColumn("_last", F.col("source_key") == ""), ["_last", "source_key"], name="_place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("_place", F.lit(len(weights))) + 1).cast("int"))
    sources = sources.select("source_key", "source_size", turn.alias("weight"),
                             (F.col("source_size") * float(epochs)).alias("cap"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = water_fill(sources, share * words)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(sources.withColumn("whole", F.floor(ratio + 1e-9).cast("int"))
                     .withColumn("part", F.greatest(F.lit(0.0), ratio - F.col("whole"))), "sources")
    extra = (by_class.join(sources, "source_key").select("source_key", "size_class", "docs", "words", "part")
             .groupBy("source_key").applyInPandas(_extra_documents, "source_key string, size_class int, extra bigint"))
    plan = stored(extra.join(sources, "source_key"), "plan")
    placed = positions_in_group(rows, ["source_key", "size_class"], "_id", "_rank", seed)
    group = F.concat_ws("|", F.col("size_class"), F.col("source_key"))
    planned = join_groups(placed.withColumn("_group", group).drop("source_key", "size_class"), plan.withColumn("_group", group), "_group")
    repeats = F.col("whole") + (F.col("_rank") < F.col("extra")).cast("int")
    return planned.select(F.col("_id").alias(id_col), *carry, "size", "source_size", "target", repeats.alias("repeats"))
