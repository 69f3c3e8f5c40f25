"""Passages that repeat across documents, wherever they stand.

Texts are cut into short paragraphs at places that the words around them choose, so
a passage copied into the middle of another sentence is cut there as it was at home.
Paragraphs meet in the lists of their rarest shingles, as many as every similar pair
must share one of. Pairs are verified by the exact Jaccard similarity of their word
shingles, and linked paragraphs form one component, of which one occurrence stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import bit_words
from ledgerline.llm.components import connected_components
from ledgerline.llm.ngram_join import CELL_BITS, SHORT_LIST, _apart, _joined, _long_cells, _side, shared_lists, verified_pairs
from ledgerline.llm.storage import join_groups, stored
from ledgerline.llm.text_hashes import LOWER, U64, PrefixHashes, find_words, mix, shingle_hashes, text_slices

REACH = 4  # words on either side that decide on a cut
PIVOTS = 4

PLACES = "id bigint, c bigint, start bigint, end bigint, nth bigint, words bigint"


def cut_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indices of words that begin a paragraph: document starts, and words whose hash is the least within reach (the first of equals)."""
    rank = mix(words)
    padded = np.concatenate([np.zeros(REACH, U64), rank, np.zeros(REACH, U64)])
    least = np.ones(len(words), bool)
    for k in range(1, REACH + 1):
        least &= (rank < padded[REACH - k:len(words) + REACH - k]) & (rank <= padded[REACH + k:len(words) + REACH + k])
    least[first[:-1][np.diff(first) > 0]] = True
    return np.flatnonzero(least)


class Paragraphs:
    """The paragraphs of one slice of texts that have at least ``width`` words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        starts, ends, first = find_words(data, offsets)
        words = PrefixHashes(LOWER[data]).of(starts, ends)
        begins = cut_words(words, first)
        stops = np.append(begins[1:], len(words))[:len(begins)]
        shingles, at = shingle_hashes(words, np.append(begins, len(words)), width)
        whole = stops - begins >= width
        self.row = (np.searchsorted(first, begins, "right") - 1)[whole]
        self.nth, self.words = np.flatnonzero(whole), (stops - begins)[whole]
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.start = (letters[starts[begins[whole]]] - letters[offsets[self.row]]).astype(np.int64)
        self.end = (letters[ends[stops[whole] - 1]] - letters[offsets[self.row]]).astype(np.int64)
        self.shingles, self.at, self.stop = shingles, at[:-1][whole], at[1:][whole]
        if len(self.at):
            # Sums over each paragraph's run of shingles; equal paragraphs get equal keys.
            sums = np.concatenate([[0], np.cumsum(mix(shingles), dtype=U64)]).astype(U64)
            self.key = mix(sums[self.stop] - sums[self.at] + (self.stop - self.at).astype(U64)).view(np.int64)
        else:
            self.key = np.empty(0, np.int64)

    def sets(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct shingles of some paragraphs, ascending in each: the paragraph's place in ``rows``, the shingle, and the size of each set."""
        counts = self.stop[rows] - self.at[rows]
        owner = np.repeat(np.arange(len(rows)), counts)
        found = self.shingles[self.at[rows][owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]]
        order = np.lexsort([found, owner])
        owner, found = owner[order], found[order]
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        return owner[fresh], found[fresh], np.bincount(owner[fresh], minlength=len(rows))


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, Paragraphs]]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, offsets in text_slices(batch.column(1)):
            yield ids.slice(first, last - first), Paragraphs(data, offsets, width)


def _count_shingles(width: int):
    """One count sketch of all shingles per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for _, found in _slices(batches, width):
            cells += np.bincount((found.shingles >> U64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(cells, 1)], pa.binary())], ["cells"])

    return run


def _entries(width: int, num: int, den: int, long_cells: np.ndarray):
    """The lists each paragraph enters: (shingle, paragraph key, part of a long list or 0). What a task has sent lately it does not send again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_long = np.unpackbits(long_cells).astype(bool)
        sent = np.empty(0, np.int64)
        for _, found in _slices(batches, width):
            keys, at = np.unique(found.key, return_index=True)
            new = ~np.isin(keys, sent, assume_unique=True)
            sent = np.union1d(sent, keys) if len(sent) < 2_000_000 else keys
            owner, shingles, sizes = found.sets(at[new])
            late = is_long[shingles >> U64(64 - CELL_BITS)]
            order = np.lexsort([late, owner])
            nth = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            enters = order[nth < (sizes + 1 + -num * sizes // den)[owner]]
            c = keys[new][owner[enters]]
            part = np.where(late[enters], 1 + c % 61, 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[enters].view(np.int64)), pa.array(c), pa.array(part)], ["h", "c", "part"])

    return run


def _occurrences(width: int, wanted: np.ndarray | None = None):
    """Where each paragraph stands; with ``wanted``, only those whose bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(wanted.view(np.uint8), bitorder="little").astype(bool)
        for ids, found in _slices(batches, width):
            hit = slice(None) if bits is None else bits[found.key & (len(bits) - 1)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found.row[hit])), *(pa.array(x[hit]) for x in (found.key, found.start, found.end, found.nth, found.words))],
                                             ["id", "c", "start", "end", "nth", "words"])

    return run


def _shingles(width: int, wanted: np.ndarray):
    """The shingle sets of the paragraphs whose bit is set, once per slice, with their size and the parity of the shingles that fall on each of 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.view(np.uint8), bitorder="little").astype(bool)
        for _, found in _slices(batches, width):
            keys, at = np.unique(found.key, return_index=True)
            hit = bits[keys & (len(bits) - 1)]
            _, shingles, sizes = found.sets(at[hit])
            ends = np.cumsum(sizes)
            sets = [shingles[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
            parity = np.bitwise_xor.reduceat(U64(1) << (shingles & U64(63)), ends - sizes) if len(sizes) else np.empty(0, U64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[hit]), pa.array(sizes), pa.array(parity.view(np.int64)), pa.array(sets, pa.binary())],
                                             ["c", "n", "parity", "shingles"])

    return run


def _with_alike(apart: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Each member outside the largest component with all members of other components of its list that can be similar.

    Sets that reach the similarity differ in few shingles, and bits of unequal parity are no more than those.
    """
    sized = apart.join(sets.select("c", "n", "parity"), "c")
    outside = sized.where("outside").select("h", F.col("c").alias("u"), F.col("root").alias("r"), F.col("n").alias("nu"), F.col("parity").alias("pu"))
    members = sized.select("h", F.col("c").alias("v"), "root", "n", "parity")
    return (outside.join(members, "h").where("root <> r").where(f"{den} * least(n, nu) >= {num} * greatest(n, nu)")
            .where(f"{num + den} * bit_count(parity ^ pu) <= {den - num} * (n + nu)").select("u", "v").distinct())


def _linked_paragraphs(texts: DataFrame, width: int, num: int, den: int, bits: int) -> DataFrame:
    """``node`` and ``root`` of every paragraph that is similar to another one."""
    long_cells = _long_cells(stored(texts.mapInArrow(_count_shingles(width), "cells binary"), "cells"))
    lists = stored(texts.mapInArrow(_entries(width, num, den, long_cells), "h bigint, c bigint, part int")
                   .repartition("h", "part").sortWithinPartitions("h", "c").mapInArrow(shared_lists, "h bigint, c bigint"), "lists")
    sized = join_groups(lists, lists.groupBy("h").agg(F.count(F.lit(1)).alias("k")).where("k > 1"), "h")
    short, long = sized.where(F.col("k") <= SHORT_LIST), stored(sized.where(F.col("k") > SHORT_LIST).select("h", "c"), "long")
    pairs = short.select("h", F.col("c").alias("u")).join(short.select("h", F.col("c").alias("v")), "h").where("u < v").select("u", "v")
    pairs = stored(pairs.distinct(), "pairs")
    met = pairs.select(F.explode(F.array("u", "v")).alias("c")).union(long.select("c"))
    wanted = bit_words(met.select(F.col("c").bitwiseAND(F.lit(bits - 1)).alias("at")), bits)
    sets = stored(texts.mapInArrow(_shingles(width, wanted), "c bigint, n bigint, parity bigint, shingles binary").dropDuplicates(["c"]), "sets")
    roots = stored(connected_components(verified_pairs(pairs, sets, num, den)), "roots")
    # Large groups of similar paragraphs join by a few of their own; only what stays apart is compared with all others.
    for attempt in range(3):
        apart = _apart(long, roots)
        if apart.isEmpty():
            break
        more = (_with_pivots(apart, attempt).where("root_u <> root_v").select("u", "v").distinct() if attempt < 2
                else _with_alike(apart, sets, num, den))
        links = stored(verified_pairs(more, sets, num, den), "similar")
        if not links.isEmpty():
            roots = _joined(roots, links)
    return roots


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
                      min_words: int = 20) -> DataFrame:
    """Occurrences of paragraphs that stand in several documents: id, ``start``, ``end``, ``passage_id``, ``first_id``, ``removed``.

    ``start`` and ``end`` count code points of the text, end exclusive. Of linked paragraphs the first
    occurrence in the smallest id stays, the others are to be removed. A passage of 50 words or more holds
    several whole paragraphs however it is embedded. Repeated paragraphs that stand together count as one run,
    and runs under ``min_words``, such as common sentences, are left alone. Null and short texts have no paragraphs. A null id counts as the largest.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    placed = texts.mapInArrow(_occurrences(width), PLACES)
    bits = 1 << 24
    roots = _linked_paragraphs(texts, width, percent, 100, bits)

    # Only keys that stand in two documents, or are linked with another, can repeat.
    seen = placed.groupBy("c").agg(F.min(F.struct(F.col("id").isNull(), "id", "start")).alias("least"), F.max("id").alias("most"))
    seen = seen.join(roots.withColumnRenamed("node", "c"), "c", "left").where("root IS NOT NULL OR most <> least.id")
    seen = stored(seen.withColumn("root", F.coalesce("root", "c")), "seen")
    groups = seen.groupBy("root").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("most <> least.id")
    repeated = stored(join_groups(seen.select("c", "root"), groups.select("root", "least"), "root"), "repeated")
    held = bit_words(repeated.select(F.col("c").bitwiseAND(F.lit(bits - 1)).alias("at")), bits)
    found = join_groups(texts.mapInArrow(_occurrences(width, held), PLACES), repeated, "c")
    by_place = Window.partitionBy("id").orderBy("nth")
    run = Window.partitionBy("id", F.col("nth") - F.col("order"))
    found = (found.withColumn("order", F.dense_rank().over(by_place)).withColumn("run_words", F.sum("words").over(run))
             .where(F.col("run_words") >= min_words))
    stays = F.col("id").eqNullSafe(F.col("least.id")) & (F.col("start") == F.col("least.start"))
    return found.select(F.col("id").alias(id_col), "start", "end", F.col("root").alias("passage_id"), F.col("least.id").alias("first_id"),
                        (~stays).alias("removed"))


def _with_pivots(apart: DataFrame, attempt: int) -> DataFrame:
    """Each member outside the largest component with a few members of its list, drawn by hash."""
    facts = [c for c in apart.columns if c not in ("h", "outside")]
    drawn = [F.min(F.struct(F.xxhash64("c", F.lit(attempt * PIVOTS + k)).alias("rank"), *facts)).alias(f"p{k}") for k in range(PIVOTS)]
    pivots = (apart.groupBy("h").agg(*drawn).select("h", F.explode(F.array(*[f"p{k}" for k in range(PIVOTS)])).alias("p"))
              .select("h", *[f"p.{c}" for c in facts]))
    return join_groups(_side(apart.where("outside"), "u"), _side(pivots, "v"), "h")
