"""Exact Jaccard join on word shingles by T-occurrence search.

Two documents link when their sets of shingles reach a Jaccard similarity.
That needs a certain number of common shingles, T, so a search over inverted
lists can leave the T - 1 longest lists of a document unread and still meet
every partner in a short one (the DivideSkip idea):

* lists are ordered by length, known from a count sketch over all shingles,
  then by hash; each document enters only its first lists in that order;
* short lists are merged by Spark's shuffle, counting how often a pair meets;
  pairs that cannot reach T with all unread lists are dropped;
* the survivors are settled by binary search of one sorted set in the other.

Documents with equal sets count as one class, so copies cost nothing. A long
list that must be read (near copies of one text by the thousand) is not
expanded into pairs: documents that meet in such lists form a family, and blocks
of a family are compared set by set within tasks, which return one link for two
components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerline.llm.bit_filter import BitTable, bit_words
from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import join_groups, stored
from ledgerline.llm.text_hashes import U64, mix, shingle_sets

CELL_BITS = 20
FILTER_BITS = 22
# Longer lists are not expanded into pairs.
SHORT_LIST = 64
# Families are compared in blocks of at most about this many shingles a side,
BLOCK_SHINGLES = 4_000_000
# and those of more than this many sets by several tasks.
BLOCK_SETS = 128
NO_ID = 2**63 - 1
PARITY = ("parity_0", "parity_1", "parity_2", "parity_3")


def _set_key(found: np.ndarray) -> int:
    """One number for a whole set: equal for equal sets."""
    return int(mix(np.array([mix(found).sum(dtype=U64) + U64(len(found))], U64)).view(np.int64)[0])


def _documents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    # A few rows at a time, since their texts are copied.
    for batch in (whole.slice(k, 500) for whole in batches for k in range(0, len(whole), 500)):
        ids = batch.column(0).fill_null(NO_ID).to_pylist()
        yield from zip(ids, shingle_sets(batch.column(1), width))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _describe(width: int):
    """Per document its id, set size, set key and the parity of the shingles that fall on each of 256 bits; per task one count sketch of all its shingles."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("c", pa.int64()), *((p, pa.int64()) for p in PARITY), ("cells", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)

        def rows():
            for doc, found in _documents(batches, width):
                np.add.at(cells, found >> U64(64 - CELL_BITS), 1)
                odd = np.bincount((found & U64(255)).astype(np.int64), minlength=256) & 1
                yield doc, len(found), _set_key(found), *np.packbits(odd.astype(bool)).view(np.int64).tolist(), None
            yield None, None, None, *[None] * len(PARITY), zlib.compress(cells, 1)

        yield from _in_batches(rows(), schema)

    return run


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << CELL_BITS, np.uint64)
    for batch in batches:
        for packed in batch.column(0):
            part = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
            total += part.view(np.uint32 if len(part) == 4 << CELL_BITS else np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total, 1)], pa.binary())], ["cells"])


def _long_cells(sketches: DataFrame) -> np.ndarray:
    """Cells that hold more shingles than chance explains: a bit map of fixed size, which each task gets.

    Sketches are added 64 at a time, so no task and not the driver reads them all.
    """
    left = sketches.rdd.getNumPartitions()
    while True:
        left = -(-left // 64)
        sketches = sketches.repartition(left).mapInArrow(_add_cells, "cells binary")
        if left == 1:
            break
    total = np.frombuffer(zlib.decompress(bytes(sketches.first()["cells"])), np.uint64)
    mean = float(total.mean())
    return np.packbits(total > mean + 6 * sqrt(mean) + SHORT_LIST / 2)


def _entries(width: int, num: int, den: int, long_cells: np.ndarray):
    """The lists that each document enters: (shingle, set key, part of the list or 0 for a short one)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_long = np.unpackbits(long_cells).astype(bool)
        held, size = [], 0
        sent: set[int] = set()  # copies of a text enter once per task

        def flush():
            h, c, part = (np.concatenate(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array(h), pa.array(c), pa.array(part)], ["h", "c", "part"])

        for _, found in _documents(batches, width):
            if not len(found):
                continue
            key = _set_key(found)
            if key in sent:
                continue
            sent.add(key)
            enter = len(found) - -(-num * len(found) // den) + 1
            late = is_long[found >> U64(64 - CELL_BITS)]
            chosen = np.concatenate([found[~late], found[late]])[:enter]
            part = np.where(np.arange(enter) < len(found) - late.sum(), 0, 1 + key % 61).astype(np.int32)
            held.append((chosen.view(np.int64), np.full(enter, key, np.int64), part))
            size += enter
            if size > 200_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by list, those whose list has another document; parts of long lists pass whole. Repeats go."""
    before = (None, None)
    waiting: tuple | None = None  # the last row of the batch before, if nothing has kept it yet
    for batch in batches:
        if not len(batch):
            continue
        h, c, part = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        fresh = np.ones(len(h), bool)
        fresh[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
        fresh[0] = (h[0], c[0]) != before
        before = (h[-1], c[-1])
        h, c, part = h[fresh], c[fresh], part[fresh]
        if not len(h):
            continue
        if waiting is not None:
            h, c, part = (np.concatenate([[x], y]).astype(y.dtype) for x, y in zip(waiting[:3], (h, c, part)))
        same = h[1:] == h[:-1]
        keep = part > 0
        keep[1:] |= same
        keep[:-1] |= same
        if waiting is not None and waiting[3]:
            keep[0] = False
            if len(h) > 1 and same[0]:
                keep[1] = True
        sent = bool(keep[-1]) or (len(h) == 1 and waiting is not None and waiting[3])
        waiting = (h[-1], c[-1], part[-1], sent)
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(h[keep]), pa.array(c[keep])], ["h", "c"])


def _sets(width: int, wanted: np.ndarray):
    """The sets of documents whose bit is set, one document per class but for chance hits."""
    schema = pa.schema([("c", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.view(np.uint8), bitorder="little").astype(bool)

        def rows():
            for doc, found in _documents(batches, width):
                key = _set_key(found)
                if bits[(key ^ doc) & ((1 << FILTER_BITS) - 1)]:
                    yield key, found.tobytes()

        yield from _in_batches(rows(), schema, 200)

    return run


def _mark_long(long_cells: np.ndarray):
    """Adds to lists whether their shingle falls in a long cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_long = np.unpackbits(long_cells).astype(bool)
        for batch in batches:
            at = batch.column("h").to_numpy().view(U64) >> U64(64 - CELL_BITS)
            yield batch.append_column("late", pa.array(is_long[at]))

    return run


def _bit_map(classes: DataFrame) -> np.ndarray:
    """A bit per hashed (class, document), 2 ** 22 bits for any number of rows; extra hits only cost work."""
    at = F.col("c").bitwiseXOR(F.col("rep")).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return bit_words(classes.select(at.alias("at")), 1 << FILTER_BITS)


def _similar(num: int, den: int):
    """Pairs whose sets reach the similarity: the smaller set's shingles are searched in the larger one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = sorted((np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)), key=len)
                if len(a) * den < num * len(b):
                    continue
                common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep[k] = den * common >= num * (len(a) + len(b) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep))

    return run


def verified_pairs(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    first = sets.select(F.col("c").alias("u"), F.col("shingles").alias("x"))
    second = sets.select(F.col("c").alias("v"), F.col("shingles").alias("y"))
    return (pairs.join(first, "u").join(second, "v").select("u", "v", "x", "y")
            .mapInArrow(_similar(num, den), "u bigint, v bigint"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       percent: int = 75) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of non-space characters with A-Z in lower case. Texts with
    fewer than ``width`` words have one shingle, the whole sequence. Null and
    blank texts have none and link with nothing: their component is their own id.
    Repeated rows stay and share a component; a null id stays null and never names
    a component unless all ids in it are null. Other columns are ignored.
    """
    num, den = percent, 100
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = stored(texts.mapInArrow(_describe(width), f"id bigint, n bigint, c bigint, {' bigint, '.join(PARITY)} bigint, cells binary"), "described")
    long_cells = _long_cells(described.where("cells IS NOT NULL").select("cells"))
    rows = described.where("cells IS NULL").drop("cells")
    classes = stored(rows.where("n > 0").groupBy("c").agg(F.min("id").alias("rep"), F.first("n").alias("n"), *[F.first(p).alias(p) for p in PARITY]), "classes")

    entries = texts.mapInArrow(_entries(width, num, den, long_cells), "h bigint, c bigint, part int")
    lists = stored(entries.repartition("h", "part").sortWithinPartitions("h", "c")
                   .mapInArrow(shared_lists, "h bigint, c bigint"), "lists")
    sizes = lists.groupBy("h").agg(F.count(F.lit(1)).alias("k"), F.min("c").alias("pivot")).where("k > 1")
    lists = stored(join_groups(lists, sizes, "h"), "sized")

    # Similar sets have similar sizes and differ in few shingles, and bits of unequal parity are no more than those.
    unequal = " + ".join(f"bit_count({p}_u ^ {p}_v)" for p in PARITY)
    alike = F.expr(f"{den} * least(n_u, n_v) >= {num} * greatest(n_u, n_v) AND {num + den} * ({unequal}) <= {den - num} * (n_u + n_v)")

    def reachable(common: str) -> Column:
        """Whether two sets can still have the T common shingles they need: unread lists add at most the larger set's unread part."""
        return F.expr(f"{common} + greatest(n_u, n_v) * {num} / {den} >= {num} * (n_u + n_v) / {num + den} - 0.001")

    def sets_of(keys: DataFrame) -> DataFrame:
        """The sets with these keys, read anew from the texts. Python gets the texts that can be meant and few others."""
        wanted = stored(classes.join(keys.distinct(), "c").select("c", "rep"), "wanted")
        near = BitTable(wanted.select("rep")).mark(texts.withColumn("rep", F.coalesce("id", F.lit(NO_ID))), "wanted", "rep")
        return stored(near.where("wanted").select("id", "text")
                      .mapInArrow(_sets(width, _bit_map(wanted)), "c bigint, shingles binary"), "sets")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets reach the similarity."""
        pairs = stored(pairs.select("u", "v"), "pairs")
        sets = sets_of(pairs.select(F.explode(F.array("u", "v")).alias("c")))
        return stored(verified_pairs(pairs, sets, num, den), "similar")

    # One comparison a document settles most groups of near copies, so their pairs are never formed.
    # It is with the first member of most of its lists, if that is in a fair share of them.
    facts = classes.select("c", "n", *PARITY)
    met = lists.where("c <> pivot").groupBy(F.col("c").alias("u"), F.col("pivot").alias("v")).agg(F.count(F.lit(1)).alias("common"))
    for end in ("u", "v"):
        met = join_groups(met, facts.select(F.col("c").alias(end), *[F.col(x).alias(f"{x}_{end}") for x in ("n", *PARITY)]), end)
    roots = connected_components(similar(met.where(alike & F.expr(f"4 * {den} * common >= {den - num} * n_u")).groupBy("u").agg(F.max_by("v", F.struct("common", "v")).alias("v"))))

    # From here on only pairs in different components count, and those meet only in lists that hold several.
    lists = lists.drop("pivot").join(roots.withColumnRenamed("node", "c"), "c", "left").withColumn("root", F.coalesce("root", "c"))
    several = lists.groupBy("h").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("h")
    lists = join_groups(lists, several, "h")
    lists = stored(lists.mapInArrow(_mark_long(long_cells), StructType([*lists.schema, StructField("late", BooleanType())]))
                   .withColumn("long", F.col("late") & (F.col("k") > SHORT_LIST)), "several")
    entered = lists.groupBy("c").agg(F.count_if("long").alias("n_long"))
    # Each entry carries what is known of its set, so that hopeless pairs end where they meet.
    short = lists.where("NOT long").join(facts.join(entered, "c"), "c").select("h", "c", "root", "n", *PARITY, "n_long")
    met = (_side(short, "u").join(_side(short, "v"), "h").where("u < v AND root_u <> root_v").where(alike)
           .groupBy("u", "v", "n_u", "n_v", "n_long_u", "n_long_v").agg(F.count(F.lit(1)).alias("common")))
    roots = _joined(roots, similar(met.where(reachable("common + least(n_long_u, n_long_v)"))))

    apart = _apart(lists.where("long").select("h", "c"), roots)
    if not apart.isEmpty():
        members = stored(_families(apart).join(classes.select("c", "n"), "c"), "families")
        blocks = _blocks(members).join(sets_of(members.select("c")), "c").select("family", "row", "column", "outside", "root", "shingles")
        links = stored(blocks.groupBy("family", "row", "column").applyInArrow(_block_links(num, den), "u bigint, v bigint"), "similar")
        if not links.isEmpty():
            roots = _joined(roots, links)

    named = (classes.join(roots.withColumnRenamed("node", "c"), "c", "left")
             .withColumn("root", F.coalesce("root", "c")))
    least = named.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = join_groups(named, least, "root").select("c", "component_id")
    lone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    whole = join_groups(rows.where("n > 0"), named, "c").select("id", "n", "component_id").union(lone)
    return whole.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("n").alias("n_shingles"),
                        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links: only the roots are linked anew."""
    for end in ("u", "v"):
        links = (links.join(roots.toDF(end, "_root"), end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root"))
    tops = connected_components(links.select("u", "v"))
    moved = roots.join(tops.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    # A linked text that had no component until now is its own old root.
    return stored(moved.union(tops.join(roots, "node", "left_anti").select("node", "root")), "roots")


def _apart(long: DataFrame, roots: DataFrame) -> DataFrame:
    """Long lists that still hold several components: each member with its root and whether it is outside the largest one."""
    labelled = long.join(roots.withColumnRenamed("node", "c"), "c", "left").withColumn("root", F.coalesce("root", "c"))
    by_root = labelled.groupBy("h", "root").agg(F.count(F.lit(1)).alias("n"))
    main = by_root.groupBy("h").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    return stored(join_groups(labelled, main.where("roots > 1"), "h")
                  .select(*long.columns, "root", (F.col("root") != F.col("main")).alias("outside")), "apart")


def _side(rows: DataFrame, end: str) -> DataFrame:
    """List members as one end of a pair, with all that is known of them."""
    return rows.select("h", F.col("c").alias(end), *[F.col(x).alias(f"{x}_{end}") for x in rows.columns if x not in ("h", "c", "outside")])


def _families(apart: DataFrame) -> DataFrame:
    """Members of long lists with their ``family``, the same for all that share a list, and whether they are outside its largest component."""
    first = apart.groupBy("h").agg(F.min("c").alias("first"))
    named = connected_components(join_groups(apart, first, "h").select(F.col("c").alias("u"), F.col("first").alias("v")))
    members = apart.select("c", "root").distinct().join(named.toDF("c", "family"), "c")
    by_root = members.groupBy("family", "root").agg(F.count(F.lit(1)).alias("k"))
    main = by_root.groupBy("family").agg(F.max_by("root", F.struct("k", "root")).alias("main"))
    return join_groups(members, main, "family").select("c", "root", "family", (F.col("root") != F.col("main")).alias("outside"))


def _blocks(members: DataFrame) -> DataFrame:
    """Families as tables of blocks: members outside the largest component are dealt over the rows, all members over the columns.

    Two components that are to be linked have at least one outside the largest, so some
    block holds both of their similar sets.
    """
    size = members.groupBy("family").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("n"))) / BLOCK_SHINGLES).alias("rows"),
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.least(F.lit(16), F.ceil(F.count(F.lit(1)) / BLOCK_SETS))).alias("columns"))
    dealt = join_groups(members, size, "family")
    row, column = (F.pmod(F.xxhash64("c"), x) for x in ("rows", "columns"))
    across = dealt.where("outside").select("c", "root", "family", "outside", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    down = dealt.select("c", "root", "family", F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"))
    return across.unionByName(down)


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``: a product of two tables of zeros and ones."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)

    def held(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
        table = np.zeros((len(sets), len(words)), np.float32)
        for k, found in enumerate(sets):
            inside = found[np.searchsorted(found, words[0]):np.searchsorted(found, words[-1], "right")]
            at = np.searchsorted(words, inside)
            table[k, at[words[at] == inside]] = 1
        return table

    for k in range(0, len(shared), 4096):
        words = shared[k:k + 4096]
        total += held(a, words) @ held(b, words).T
    return total


def _block_links(num: int, den: int):
    """One link for any two components with similar sets in a block."""

    def run(block: pa.Table) -> pa.Table:
        def side(outside: bool) -> list[tuple[np.ndarray, list[np.ndarray]]]:
            rows = block.filter(pc.equal(block["outside"], outside))
            return [(part["root"].to_numpy(), [np.frombuffer(x.as_buffer(), U64) for x in part["shingles"]])
                    for part in (rows.slice(k, 1000) for k in range(0, len(rows), 1000))]

        links = [np.empty((0, 2), np.int64)]
        columns = side(False)
        for root_a, a in side(True):
            size_a = np.array([len(x) for x in a])[:, None]
            for root_b, b in columns:
                common = _common(a, b).astype(np.int64)
                size_b = np.array([len(x) for x in b])
                u, v = np.nonzero((den * common >= num * (size_a + size_b - common)) & (root_a[:, None] != root_b))
                links.append(np.unique(np.stack([root_a[u], root_b[v]], 1), axis=0))
        u, v = np.unique(np.concatenate(links), axis=0).T
        return pa.table({"u": pa.array(u), "v": pa.array(v)})

    return run
