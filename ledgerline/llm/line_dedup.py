"""Lines that repeat across documents, as per-document keep bitmaps.

Long lines are reduced to 128-bit hashes and range-partitioned by hash, then document:
a line that a third of all documents hold spreads over many partitions. Each
partition is read in order once, and passes on the first occurrence of every line in
every document. Their sums say which lines are shared and which document keeps them.
Text is read to cut the lines and again to apply a bitmap, and never travels with the lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
LINE = ["_hash", "_more"]
ROW = ["_id", "_text"]


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shared_line_bits(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Id and text hash of every row that loses lines, with ``n_dropped`` and ``keep``, 64 lines to a word."""
    text = F.col(text_col).cast("string")
    cut = docs.select(F.col(id_col).alias("_id"), _fingerprint(text).alias("_text"), F.posexplode(_lines(text)).alias("_at", "_line"))
    cut = cut.where(F.char_length("_line") >= min_chars).withColumn("_line", line_key(F.col("_line"))).where(F.char_length("_line") >= min_chars)
    lines = stored(cut.select(F.xxhash64("_line").alias("_hash"), F.xxhash64(F.lit(1), "_line").alias("_more"), *ROW, "_at"), "lines")
    in_document = Window.partitionBy(*LINE, "_id").orderBy("_text", "_at")
    firsts = lines.repartitionByRange(*LINE, "_id").withColumn("_nth", F.row_number().over(in_document)).where("_nth = 1")
    shared = stored(firsts.groupBy(*LINE).agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
                    .where(F.col("_docs") >= min_docs).drop("_docs"), "shared-lines")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_at").bitwiseAND(F.lit(63)))
    words = (lines.join(shared, LINE).where(~F.col("_id").eqNullSafe(F.col("_keeper")))
             .groupBy(*ROW, F.shiftright("_at", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    bits = words.groupBy(*ROW).agg(F.sum(F.bit_count("_bits")).alias("n_dropped"), F.max("_word").alias("_last"),
                                   F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_set"))
    keep = F.transform(F.sequence(F.lit(0), "_last"), lambda w: F.bitwise_not(F.coalesce(F.try_element_at("_set", w), F.lit(0).cast("bigint"))))
    return bits.select(*ROW, "n_dropped", keep.alias("keep"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_docs: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``keep``, the bitmap of the lines that stay.

    Lines are equal without blanks at their ends and with A-Z in lower case. One of at
    least ``min_chars`` characters in at least ``min_docs`` documents stays only in the
    document with the largest id, there as often as it occurs. Rows that share an id
    are one document; a null id is the smallest. A null text is one empty line.
    Word ``i`` of ``keep`` has the bits of lines ``64 i`` to ``64 i + 63``; all
    lines beyond its end stay, and it is null where none is dropped. Columns of
    ``docs`` named like a result are replaced.
    """
    bits = shared_line_bits(docs, id_col, text_col, min_chars, min_docs)
    text = F.col(text_col).cast("string")
    rows = docs.drop(*{"n_lines", "n_dropped", "keep"} - {id_col, text_col})
    rows = rows.withColumn("n_lines", F.size(_lines(text)).cast("bigint")).withColumn("_fingerprint", _fingerprint(text))
    found = rows.join(bits, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_fingerprint") == F.col("_text")), "left")
    return found.withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0).cast("bigint"))).drop(*ROW, "_fingerprint")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps, joined again; null texts are empty."""
    def stays(_: Column, at: Column) -> Column:
        word = F.try_element_at(keep, (F.shiftright(at, 6) + 1).cast("int"))
        return F.coalesce(F.getbit(word, at.bitwiseAND(F.lit(63))), F.lit(1)) == 1

    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))
