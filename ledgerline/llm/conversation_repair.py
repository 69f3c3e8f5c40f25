"""Cheapest repairs that make conversations alternate: ``system``? then ``user`` and ``assistant`` in turn.

Repairing is a shortest path over four states. Costs to the end are computed
backwards, but kept only at checkpoints: a conversation of n rows is cut into blocks of
about sqrt(n) rows. Each block is first reduced to a small table of costs
between states; these give the cost vector at every checkpoint. From it each block is
computed again on its own, and walked forward to name the edits. Blocks are rows of a
table, so that one conversation may hold any share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.ranking import with_positions

ROLES = ("user", "assistant", "system")
EDIT, REMOVE = 3, 4  # costs: change of role, inserted row or truncated text; deleted row
FAR = np.int64(1) << 40

# States: nothing yet, after system, after user, after assistant.
KEPT = np.array([[2, 2, -1, 2], [-1, -1, 3, -1], [1, -1, -1, -1], [-1, -1, -1, -1]])  # next state by role (or other) and state
FITTING = np.array([2, 2, 3, 2])  # next state after a row of the only role that can be put there
COMPLETE = np.array([True, False, False, True])
# A row's code is 3 * role + fault; the end of a conversation has a code of its own.
FINE, DELETED, TRUNCATED = range(3)
END = 12


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs over two steps; the last two axes are states."""
    return (first[..., :, :, None] + second[..., None, :, :]).min(axis=-2)


def _step_costs() -> np.ndarray:
    """Costs between states by code, with any rows inserted before."""
    insert = np.where(np.eye(4, dtype=bool), 0, FAR)
    insert[range(4), FITTING] = EDIT
    insert = _then(_then(insert, insert), insert)
    steps = np.full((END + 1, 4, 4), FAR)
    for code in range(END):
        for state in range(4):
            steps[code, state, state] = REMOVE
            if code % 3 != DELETED:
                extra = EDIT * (code % 3 == TRUNCATED)
                steps[code, state, FITTING[state]] = EDIT + extra
                if KEPT[code // 3, state] >= 0:
                    steps[code, state, KEPT[code // 3, state]] = extra
    steps[END, COMPLETE, COMPLETE] = 0
    return _then(insert, steps)


STEPS = _step_costs()


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each list, and all values."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return np.cumsum(sizes) - sizes, sizes, column.flatten().to_numpy(zero_copy_only=False)


def costs_before(steps: np.ndarray, starts: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each step of each chain the costs from every state to the chain's end, where ``after`` holds. All chains advance together."""
    out = np.zeros((len(steps), *after.shape[1:]), np.int64)
    order = np.argsort(-sizes, kind="stable")
    now = after[order].copy()
    for at in range(sizes.max(initial=0) - 1, -1, -1):
        n = np.count_nonzero(sizes > at)
        rows = starts[order[:n]] + at
        now[:n] = np.minimum(_then(steps[rows], now[:n]), FAR)
        out[rows] = now[:n]
    return out


def walk(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """From each of four entry states: the exit state of each block, and the edits of all its rows, each with the role it leaves.

    Of edits that are equally cheap, the first in ASCII order is taken.
    """
    before = costs_before(STEPS[codes], starts, sizes, after[:, :, None])[:, :, 0]
    state = np.tile(np.arange(4), (len(sizes), 1))
    edits = [[""] * len(codes) for _ in range(4)]
    for at in range(sizes.max(initial=0)):
        blocks = np.flatnonzero(sizes > at)
        rows = starts[blocks] + at
        later = np.where((at + 1 < sizes[blocks])[:, None], before[np.minimum(rows + 1, len(codes) - 1)], after[blocks])
        for entry in range(4):
            left = np.arange(len(blocks))
            while len(left):
                s, code = state[blocks[left], entry], codes[rows[left]]
                cost, fits = before[rows[left], s], FITTING[s]
                kept = np.where(code < END, KEPT[np.minimum(code // 3, 3), s], -1)
                extra = EDIT * (code % 3 == TRUNCATED)
                choices = [(code < END) & (cost == REMOVE + later[left, s]), cost == EDIT + before[rows[left], fits],
                           (code < END) & (code % 3 != DELETED) & (kept >= 0) & (cost == extra + later[left, kept]), code < END]
                letter = np.select(choices, [0, 1, 2, 3], 4)
                turned = np.select([letter == 2, (letter == 1) | (letter == 3)], [kept, fits], s)
                for row, one, role in zip(rows[left].tolist(), letter.tolist(), turned.tolist()):
                    edits[entry][row] += ("D-", "I" + "-sua"[role], "K" + "-sua"[role], "R" + "-sua"[role], "")[one]
                state[blocks[left], entry] = turned
                left = left[letter == 1]
    return state, edits


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, sizes, codes = _lists(batch.column(2))
        costs = costs_before(STEPS[codes], starts, sizes, np.tile(np.where(np.eye(4, dtype=bool), 0, FAR), (len(sizes), 1, 1)))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 16, pa.int32()), pa.array(costs[starts].ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["_first", "_block", "costs"])


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One conversation a row with the costs of its blocks in order; out come the costs after each block."""
    for batch in batches:
        starts, sizes, costs = _lists(batch.column(1))
        starts, sizes = starts // 16, sizes // 16
        steps = costs.reshape(-1, 4, 4)
        before = costs_before(steps, starts, sizes, np.zeros((len(sizes), 4, 1), np.int64))[:, :, 0]
        after = np.vstack([before[1:], np.zeros((min(1, len(before)), 4), np.int64)])
        after[(starts + sizes - 1)[sizes > 0]] = 0
        which = np.repeat(np.arange(len(sizes)), sizes)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(steps) + 1) * 4, pa.int32()), pa.array(after.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), pa.array(np.arange(len(which)) - starts[which]), lists],
                                         ["_first", "_block", "after"])


def _block_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, sizes, codes = _lists(batch.column(2))
        exits, edits = walk(codes, starts, sizes, _lists(batch.column(3))[2].reshape(-1, 4))
        offsets = pa.array(np.append(starts, len(codes)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(e, pa.string())) for e in edits]
        exits = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 4, pa.int32()), pa.array(exits.ravel().astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], exits, *lists], ["_first", "_block", "exits", "e0", "e1", "e2", "e3"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One conversation a row with its blocks' exit states in order; out comes the state in which each block is entered."""
    for batch in batches:
        firsts, blocks, entries = [], [], []
        for first, exits in zip(batch.column(0).to_pylist(), batch.column(1)):
            state = 0
            for block, leads in enumerate(exits.values.to_numpy().reshape(-1, 4)):
                firsts.append(first), blocks.append(block), entries.append(int(state))
                state = leads[state]
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(blocks, pa.int64()), pa.array(entries, pa.int32())],
                                         ["_first", "_block", "_entry"])


def _in_order(blocks: DataFrame, values: str) -> DataFrame:
    """One row per conversation: a short list per block, joined in the order of the blocks."""
    listed = F.array_sort(F.collect_list(F.struct("_block", values)))
    return blocks.groupBy("_first").agg(F.flatten(F.transform(listed, lambda b: b[values])).alias(values))


def diagnose(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The rows in order, numbered by ``_at``, with ``fault``: blank, duplicate, truncated or null, the first that holds.

    ``_first`` is the number of the conversation's first row, ``_rows`` their count. Null
    roles and texts are empty; a null turn comes first, and rows of one turn are ordered by role and text.
    """
    named = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    placed = stored(with_positions(named, ["conv_id", "turn", "role", "text"], name="_at"), "turns")
    spans = stored(placed.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")), "spans")
    placed = placed.join(spans, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    said = ["_first", "role", "_hash", "_more"]
    placed = stored(placed.withColumn("_hash", F.xxhash64("text")).withColumn("_more", F.xxhash64(F.lit(1), "text")), "placed")
    repeated = stored(placed.groupBy(*said).agg(F.min("_at").alias("_earliest"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").drop("_n"), "repeated")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.col("_at") > F.col("_earliest"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return placed.join(repeated, said, "left").withColumn("fault", fault).drop("_hash", "_more", "_earliest")


def repair_edits(turns: DataFrame, least_block: int = 256) -> DataFrame:
    """The cheapest edits of diagnosed rows, in order of ``_at`` and ``_step``: ``edit`` (Keep, Rerole, Delete, Insert), ``role`` and ``text``.

    Blank and duplicate rows are deleted. Of equally cheap repairs the one whose
    initials come first in ASCII order is taken. Rows inserted at the end of a conversation
    have the number after its last row; ``edit_cost`` is what an edit costs.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "u", 0).when(initial == "a", 1).when(initial == "s", 2).otherwise(3)
    fault = F.when(F.col("fault").isin("blank", "duplicate"), DELETED).when(F.col("fault") == "truncated", TRUNCATED).otherwise(FINE)
    length = F.greatest(F.lit(least_block), F.ceil(F.sqrt("_rows"))).cast("bigint")
    coded = turns.select("_first", "_at", (role * 3 + fault).alias("_code"), F.expr("_at - _first = _rows - 1").alias("_last"),
                         F.floor((F.col("_at") - F.col("_first")) / length).cast("bigint").alias("_block"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("_at", "_code"))), lambda r: r["_code"])
    blocks = coded.groupBy("_first", "_block").agg(listed.alias("codes"), F.max("_last").alias("_last"), F.min("_at").alias("_start"))
    blocks = stored(blocks.withColumn("codes", F.when(F.col("_last"), F.array_append("codes", F.lit(END))).otherwise(F.col("codes"))), "blocks")
    key = ["_first", "_block"]
    costs = blocks.select(*key, "codes").mapInArrow(_block_costs, "_first bigint, _block bigint, costs array<bigint>")
    after = _in_order(costs, "costs").mapInArrow(_checkpoints, "_first bigint, _block bigint, after array<bigint>")
    ways = stored(blocks.join(after, key).select(*key, "codes", "after").mapInArrow(
        _block_edits, "_first bigint, _block bigint, exits array<int>, " + ", ".join(f"e{s} array<string>" for s in range(4))), "ways")
    entries = _in_order(ways, "exits").mapInArrow(_entries, "_first bigint, _block bigint, _entry int")
    taken = F.element_at(F.array("e0", "e1", "e2", "e3"), F.col("_entry") + 1)
    edits = (ways.join(entries, key).join(blocks.select(*key, "_start"), key)
             .select("_first", "_start", F.posexplode(taken).alias("_k", "_edits")).where("_edits <> ''")
             .select("_first", (F.col("_start") + F.col("_k")).alias("_at"), F.posexplode(F.regexp_extract_all("_edits", F.lit("(..)"), 1)).alias("_step", "_edit")))
    edit, given = F.substring("_edit", 1, 1), F.when(F.col("_edit").endswith("u"), "user").otherwise("assistant")
    own = turns.select("_first", "_at", F.col("role").alias("_role"), F.col("text").alias("_text"), "fault")
    cost = F.when(edit == "D", REMOVE).otherwise(F.when(edit == "K", 0).otherwise(EDIT)
                                                 + F.when((edit != "I") & (F.col("fault") == "truncated"), EDIT).otherwise(0))
    return edits.join(own, ["_first", "_at"], "left").select(
        "_first", "_at", "_step", edit.alias("edit"), cost.alias("edit_cost"), F.when(edit.isin("K", "D"), F.col("_role")).otherwise(given).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("_text")).alias("text"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted edits, one conversation after the other: the initials, and the hash of what remains. Texts are hashed as they pass."""
    current, letters, digest, cost, lines, done = None, [], hashlib.sha256(), 0, 0, []

    def packed() -> pa.RecordBatch:
        kinds = {"_first": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(), "cost": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds.values())], list(kinds))

    for batch in batches:
        for first, edit, price, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if first != current:
                if current is not None:
                    done.append((current, "".join(letters), digest.hexdigest(), cost))
                current, letters, digest, cost, lines = first, [], hashlib.sha256(), 0, 0
            letters.append(edit)
            cost += price
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if done:
            yield packed()
            done.clear()
    if current is not None:
        done.append((current, "".join(letters), digest.hexdigest(), cost))
        yield packed()


def conversation_report(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", least_block: int = 256) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair and the hash of the repaired rows.

    ``gaps`` counts turns missing between the first and the last; ``illegal`` counts
    neighbours that may not follow each other. An empty table gives an empty report.
    """
    turns = stored(diagnose(rows, conv_col, turn_col, role_col, text_col), "diagnosed")
    initial = F.substring("role", 1, 1)
    following = turns.select("_first", (F.col("_at") - 1).alias("_at"), initial.alias("_next"))
    pairs = turns.select("_first", "_at", initial.alias("_own")).join(following, ["_first", "_at"])
    illegal = (pairs.where(~F.concat("_own", "_next").isin("su", "ua", "au")).groupBy("_first").agg(F.count(F.lit(1)).alias("illegal")))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = turns.groupBy("_first").agg(F.first("conv_id").alias("conv_id"), F.max("turn").alias("_high"), F.min("turn").alias("_low"), *faults)
    distinct = turns.where("turn IS NOT NULL").groupBy("_first", "turn").agg(F.lit(1).alias("_one")).groupBy("_first").agg(F.count("_one").alias("_turns"))
    edits = repair_edits(turns, least_block).repartition("_first").sortWithinPartitions("_first", "_at", "_step")
    audits = edits.select("_first", "edit", "edit_cost", "role", "text").mapInArrow(
        _summaries, "_first bigint, audit string, repaired_sha256 string, cost bigint")
    gaps = F.coalesce(F.expr("CAST(_high AS BIGINT) - _low + 1 - _turns"), F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return (counts.join(distinct, "_first", "left").join(illegal, "_first", "left").join(audits, "_first", "left")
            .select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", F.coalesce("illegal", zero).alias("illegal"),
                    F.coalesce("cost", zero).alias("cost"), F.coalesce("audit", F.lit("")).alias("audit"), "repaired_sha256"))
