"""Collocations by exact phrase counts, kept in counting quotient filters.

Frequent words get dense ids. A phrase packs into three ids, which an invertible
permutation turns into a quotient and a remainder. The quotient's leading bits name one of
many filters and are not stored; all others stay in full, so that a sorted array of 64-bit
entries with counts loses nothing and every entry can be turned back into its words. Each
block of text makes its own sorted filters; merging those of one quotient gives the
counts over the whole corpus.

A block of text carries only its own list of words. The ids reach it by a join on these
lists, so that the vocabulary may grow with the corpus and is never sent whole to a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text_hashes import LOWER, U64, mix, text_slices
from ledgerline.operators.ranking import with_positions

UNKNOWN = "und"
BLOCK_BYTES = 16 << 20
FILTER_ENTRIES = 1 << 20
PIECE_END = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
BLANK = PIECE_END | np.isin(np.arange(256), [32, 9])


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts in lower case, and where a new piece of text begins."""
    data = LOWER[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(BLANK[data], out=inside[1:-1])
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    border[:-1] |= PIECE_END[data]
    piece = np.cumsum(border, dtype=np.int32)[starts]
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[inside[1:-1]])])
    return words.dictionary_encode(), np.flatnonzero(piece[1:] != piece[:-1]) + 1


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of one language: its distinct words, how often each occurs, and the text as numbers in that list, -1 between pieces."""
    done = 0
    for batch in batches:
        for lang in batch.column(0).unique():
            for _, _, data, offsets in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang)), BLOCK_BYTES):
                words, pieces = cut_words(data, offsets)
                codes = words.indices.to_numpy().astype(np.int32)
                counts = np.bincount(codes, minlength=len(words.dictionary))
                row = [[f"{TaskContext.get().partitionId()}-{done}"], [lang.as_py()], [words.dictionary.cast(pa.string())],
                       [pa.array(counts, pa.int64())], [np.insert(codes, pieces, -1).tobytes()]]
                kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds)], ["block", "lang", "words", "counts", "codes"])
                done += 1


@dataclass(frozen=True)
class Packing:
    """How three word ids of ``bits`` bits each become the number of a filter (``parts`` bits) and an entry in it. Id 0 stands for no word."""

    bits: int
    parts: int

    @classmethod
    def choose(cls, vocabulary: int, words: int) -> Packing:
        bits = max(2, vocabulary.bit_length())
        if bits > 31:
            raise ValueError("more than 2 ** 31 frequent words")
        wanted = (2 * words // FILTER_ENTRIES).bit_length()
        return cls(bits, min(bits, max(wanted, 3 * bits - 64)))

    def _turn(self, low: np.ndarray) -> np.ndarray:
        return mix(low) >> U64(64 - self.bits)

    def pack(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = b.astype(U64) << U64(self.bits) | c.astype(U64)
        quotient = a.astype(U64) ^ self._turn(low)
        rest = U64(self.bits - self.parts)
        return (quotient >> rest).astype(np.int64), (quotient & ((U64(1) << rest) - U64(1))) << U64(2 * self.bits) | low

    def unpack(self, part: int, entries: np.ndarray) -> list[np.ndarray]:
        low = entries & U64((1 << 2 * self.bits) - 1)
        quotient = U64(part << (self.bits - self.parts)) | entries >> U64(2 * self.bits)
        ids = quotient ^ self._turn(low), low >> U64(self.bits), low & U64((1 << self.bits) - 1)
        return [i.astype(np.int64) for i in ids]


def merge_counts(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct entries with their summed counts. A stable sort merges runs that are sorted already."""
    order = np.argsort(entries, kind="stable")
    entries = entries[order]
    first = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])[:len(entries)])
    return entries[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def sorted_filters(packing: Packing, *ids: np.ndarray) -> pa.RecordBatch:
    """The phrases of one block as sorted filters: one row per filter, with its entries and their counts."""
    part, entries = packing.pack(*ids)
    order = np.argsort(part.astype(np.uint16) if packing.parts <= 16 else part, kind="stable")
    part, entries = part[order], entries[order]
    parts, at = np.unique(part, return_index=True)
    filters = []
    for own in np.split(entries, at[1:]) if len(parts) else []:
        own.sort()
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        filters.append((own[first].tobytes(), np.diff(np.append(first, len(own))).astype(np.int32).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), *(pa.array([f[k] for f in filters], pa.binary()) for k in (0, 1))],
                                      ["part", "entries", "counts"])


def _block_filters(packing: Packing):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, known, ids in zip(*(batch.column(k) for k in range(3))):
                codes = np.frombuffer(codes.as_buffer(), np.int32)
                by_code = np.zeros(codes.max(initial=0) + 2, np.int32)  # the last one stands for -1
                by_code[known.values.to_numpy()] = ids.values.to_numpy()
                words = by_code[codes]
                two = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
                # Pairs and triples follow each other, so that only one of them is in memory.
                yield sorted_filters(packing, np.zeros(len(two), np.int32), words[two], words[two + 1])
                three = two[:-1][two[1:] == two[:-1] + 1]
                yield sorted_filters(packing, words[three], words[three + 1], words[three + 2])

    return run


def _merge_filters(packing: Packing, min_count: int):
    def run(filters: pa.Table) -> pa.Table:
        entries, counts = (np.frombuffer(b"".join(x.as_py() for x in filters.column(k)), t) for k, t in (("entries", U64), ("counts", np.int32)))
        entries, counts = merge_counts(entries, counts.astype(np.int64))
        often = counts >= min_count
        ids = packing.unpack(filters.column("part")[0].as_py(), entries[often])
        return pa.table([*map(pa.array, ids), pa.array(counts[often])], names=["a", "b", "c", "n"])

    return run


def count_phrases(docs: DataFrame, text_col: str, lang_col: str, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words with ids and counts, phrases of two (``a`` is 0) and three ids with counts, and all words per language.

    Words and phrases that occur fewer than ``min_count`` times in their language are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_word_blocks, "block string, lang string, words array<string>, counts array<bigint>, codes binary"), "word-blocks")
    listed = blocks.select("lang", F.inline(F.arrays_zip("words", "counts")))
    words = stored(listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    vocabulary = with_positions(words.where(F.col("n") >= min_count), ["lang", "word"], name="id")
    vocabulary = stored(vocabulary.withColumn("id", F.col("id") + 1), "vocabulary")
    packing = Packing.choose(vocabulary.count(), words.agg(F.sum("n")).first()[0] or 0)
    ids = (blocks.select("block", "lang", F.posexplode("words").alias("code", "word")).join(vocabulary.drop("n"), ["lang", "word"])
           .groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("ids")).select("block", "ids.code", "ids.id"))
    filters = blocks.select("block", "codes").join(ids, "block").select("codes", "code", "id").mapInArrow(
        _block_filters(packing), "part bigint, entries binary, counts binary")
    phrases = filters.groupBy("part").applyInArrow(_merge_filters(packing, min_count), "a bigint, b bigint, c bigint, n bigint")
    return vocabulary, stored(phrases, "phrases"), totals


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exact."""
    a, left, right = (x.cast("decimal(20,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _best(rows: DataFrame, group: list[str], order: list[Column], limit: int, name: str) -> DataFrame:
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(name) <= limit)


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10, covered: int = 50,
                      limit: int = 2000) -> DataFrame:
    """The ``limit`` phrases of two or three words per language that stand together most beyond chance.

    Words are split at blanks and tabs, pieces at punctuation and line ends; A-Z count as lower case. A
    phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores a million times a * a / (l * r),
    rounded down; its weakest cut counts. A pair goes if one phrase of three words covers
    ``covered`` percent of its occurrences. Null texts are empty, a null language is ``und``;
    repeated rows count again.
    """
    words, phrases, totals = count_phrases(docs, text_col, lang_col, min_count)
    pairs, triples = phrases.where("a = 0").drop("a"), phrases.where("a > 0")
    one = {k: words.select(F.col("id").alias(k), F.col("word").alias(f"word_{k}"), F.col("n").alias(f"n_{k}")) for k in "abc"}
    lang = words.select(F.col("id").alias("c"), "lang")
    longer = (triples.select(F.explode(F.array(F.struct(F.col("a").alias("b"), F.col("b").alias("c")), F.struct("b", "c"))).alias("_pair"), "n")
              .groupBy("_pair.b", "_pair.c").agg(F.max("n").alias("_longer")))
    two = (pairs.join(longer, ["b", "c"], "left").where(F.coalesce(100 * F.col("_longer") < covered * F.col("n"), F.lit(True)))
           .join(one["b"], "b").join(one["c"], "c").join(lang, "c")
           .select("lang", F.concat_ws(" ", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), F.col("n_b").alias("l"), F.col("n_c").alias("r"))
           .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    three = (triples.join(pairs.withColumnRenamed("n", "n_bc"), ["b", "c"])
             .join(pairs.select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("n").alias("n_ab")), ["a", "b"])
             .join(one["a"], "a").join(one["b"], "b").join(one["c"], "c").join(lang, "c"))
    cuts = [F.struct(_score(F.col("n"), F.col(x), F.col(y)).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r"))
            for k, x, y in ((1, "n_a", "n_bc"), (2, "n_ab", "n_c"))]
    three = (three.withColumn("_cut", F.least(*cuts))
             .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "_cut.l", "_cut.r", "_cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each of 64 shares of a language hands on its best, so that the last ranking is of bounded size.
    shares = two.unionByName(three).withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = _best(_best(shares, ["lang", "_share"], order, limit, "_rank").drop("_rank", "_share"), ["lang"], order, limit, "rank")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
