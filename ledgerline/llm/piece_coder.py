"""SentencePiece encoding and decoding in numpy batches.

``encode`` gives the ids that the SentencePiece library gives for a BPE model with
byte fallback. Each distinct word is encoded once. Words of equal length advance
together through a Viterbi lattice: at every character end, all substrings that end
there are probed in the sorted hashes of the pieces, and the longest piece that may
follow the best path to its start becomes the back pointer. A piece may follow
another if merging, replayed over both, would never join across their border;
exactly one candidate passes, so the path is the one that merging by score finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text_hashes import BYTE_VALUES, U64, PrefixHashes, text_slices

NEVER = np.int64(1) << 40
STEP = U64(0xD6E8FEB86659FD93)
# Longer words are rare; they are merged one by one.
LATTICE_BYTES = 48
CACHED_WORDS = 150_000
# Rows whose texts are copied at a time.
BATCH_ROWS = 500
BLANK = "▁"


class KnownWords:
    """The ids of words by the words' hashes."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.begins, self.sizes, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def find(self, words: np.ndarray) -> np.ndarray:
        return np.array([self.index.get(w, -1) for w in words.tolist()], np.int64)

    def add(self, words: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> None:
        self.index.update(zip(words.tolist(), range(len(self.index), len(self.index) + len(words))))
        self.begins = np.append(self.begins, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes, self.flat = np.append(self.sizes, sizes), np.append(self.flat, flat)


_met: dict[int, tuple[PieceModel, KnownWords]] = {}


def _kept(model: PieceModel) -> tuple[PieceModel, KnownWords]:
    """This worker's first copy of the model with all that it has learnt since."""
    key = hash((model.piece_keys.tobytes(), model.piece_ids.tobytes()))
    if key not in _met:
        _met.clear()
        _met[key] = model, KnownWords()
    return _met[key]


@dataclass
class PieceModel:
    """The tables of one model; all have the size of its vocabulary."""

    ids: dict[str, int]
    ranks: np.ndarray  # by id; characters rank first, ids that never merge come last
    byte_ids: np.ndarray
    pieces: list[bytes]  # what each id decodes to
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file on the driver. Only BPE models with byte fallback and no text normalisation are supported."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        trained, rules = proto.trainer_spec, proto.normalizer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: not a BPE model with byte fallback and plain text")
        normal = {i: p.piece.replace(BLANK, " ") for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == p.BYTE])
        out = [normal.get(i, "").encode() for i in range(len(proto.pieces))]
        for value, i in enumerate(byte_ids):
            out[i] = bytes([value])
        ranks = np.array([-round(p.score) for p in proto.pieces], np.int64)
        return cls({text: i for i, text in normal.items()}, ranks, byte_ids, out)

    def __post_init__(self):
        unknown = len(self.pieces)  # stands for any character without a piece
        self.left = np.full(unknown + 1, -1, np.int32)
        self.right = np.full(unknown + 1, -1, np.int32)
        pairs, usable = {}, []
        for text, i in self.ids.items():
            for cut in range(1, len(text)):
                a, b = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a << 20 | b] = i
        self.ranks = np.append(self.ranks, -1)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.ranks[i] = -1
                usable.append(i)
                continue
            merged = self.merge(text, halves=True)
            if len(merged) == 2 and pairs.get(merged[0] << 20 | merged[1]) == i:
                self.left[i], self.right[i] = merged
                usable.append(i)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = self.ranks[[pairs[k] for k in self.pair_keys.tolist()]]
        self.memo_keys, self.memo_fine = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        self.pair_seen = self._seen(self._spread(self.pair_keys))
        hashes = np.array([self._hash(self.pieces[i]) for i in usable], U64)
        order = np.argsort(hashes)
        self.piece_keys, self.piece_ids = hashes[order], np.array(usable, np.int32)[order]
        self.piece_seen = self._seen(hashes)
        self.longest = max(len(self.pieces[i]) for i in usable)

    @staticmethod
    def _hash(piece: bytes) -> np.uint64:
        out = np.zeros(1, U64)
        for byte in piece:
            out = out * STEP + BYTE_VALUES[byte]
        return out[0]

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return keys.astype(U64) * STEP

    @staticmethod
    def _seen(hashes: np.ndarray) -> np.ndarray:
        """Flags by leading bits, so that most misses need no search."""
        seen = np.zeros(1 << 21, bool)
        seen[hashes >> U64(43)] = True
        return seen

    def merge(self, text: str, halves: bool = False) -> list[int]:
        """Ids by merging the best pair, leftmost first, until none is left; with ``halves``, until only two symbols are."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (i := self.ids.get(parts[a] + parts[b])) is not None:
                heapq.heappush(waiting, (int(self.ranks[i]), a, parts[a] + parts[b]))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        left = len(parts)
        while waiting and not (halves and left == 2):
            _, a, joined = heapq.heappop(waiting)
            b = after[a]
            if parts[a] is None or b >= len(parts) or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], after[a] = joined, None, after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            left -= 1
            offer(before[a], a)
            offer(a, after[a])
        out: list[int] = []
        for part in parts:
            if part is not None:
                i = self.ids.get(part)
                out += [i] if i is not None else self.byte_ids[list(part.encode())].tolist()
        return out

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours apart; -1 stands for the start of a word. Recent answers are kept."""
        keys = a.astype(np.int64) << 20 | b
        slots = self._spread(keys) >> U64(44)
        fine = self.memo_fine[slots]
        new = np.flatnonzero((self.memo_keys[slots] != keys) & (a >= 0))
        if len(new):
            fine[new] = self._apart(a[new], b[new])
            self.memo_keys[slots[new]], self.memo_fine[slots[new]] = keys[new], fine[new]
            # Of keys that share a slot the last one stays; its own answer must be there.
            last = self.memo_keys[slots[new]] == keys[new]
            self.memo_fine[slots[new[last]]] = fine[new[last]]
        fine[a < 0] = True
        return fine

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merges of both pieces are undone from the latest back, looking for one across the border that comes earlier."""
        fine = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a, b
        used_x = used_y = np.full(len(rows), NEVER)  # the rank at which x and y disappear into a larger piece
        while len(rows):
            keys = x.astype(np.int64) << 20 | y
            joined = np.full(len(rows), NEVER)
            likely = np.flatnonzero(self.pair_seen[self._spread(keys) >> U64(43)])
            at = np.minimum(np.searchsorted(self.pair_keys, keys[likely]), len(self.pair_keys) - 1)
            joined[likely] = np.where(self.pair_keys[at] == keys[likely], self.pair_ranks[at], NEVER)
            apart = ~((joined < used_x) & (joined <= used_y))
            fine[rows[~apart]] = False
            rank_x, rank_y = self.ranks[x], self.ranks[y]
            go = apart & ((rank_x >= 0) | (rank_y >= 0))
            rows, x, y, used_x, used_y, rank_x, rank_y = (v[go] for v in (rows, x, y, used_x, used_y, rank_x, rank_y))
            undo_x = rank_x > rank_y
            used_x, used_y = np.where(undo_x, rank_x, used_x), np.where(undo_x, used_y, rank_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return fine

    def lattice(self, data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Back pointers of words of one length: by end, the last piece and where it starts."""
        letters = data[starts + np.arange(length)[:, None]]
        values = BYTE_VALUES[letters]
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for begin in range(length):
            hashes = np.zeros(len(starts), U64)
            for end in range(begin + 1, min(length, begin + self.longest) + 1):
                hashes = hashes * STEP + values[end - 1]
                rows = np.flatnonzero(self.piece_seen[hashes >> U64(43)])
                if len(rows):
                    at = np.minimum(np.searchsorted(self.piece_keys, hashes[rows]), len(self.piece_keys) - 1)
                    hit = self.piece_keys[at] == hashes[rows]
                    found[begin, end] = rows[hit], self.piece_ids[at[hit]]
        piece = np.full((length + 1, len(starts)), -1, np.int32)
        origin = np.zeros((length + 1, len(starts)), np.int16)
        for end in range(1, length + 1):
            for begin in range(max(0, end - self.longest), end):
                rows, ids = found.get((begin, end), ((), ()))
                if len(rows):
                    free = piece[end][rows] < 0
                    rows, ids = rows[free], ids[free]
                    fits = self.may_follow(piece[begin][rows], ids)
                    piece[end][rows[fits]], origin[end][rows[fits]] = ids[fits], begin
            whole = (letters[end] & 0xC0) != 0x80 if end < length else np.ones(len(starts), bool)
            for row in np.flatnonzero(whole & (piece[end] < 0)):  # a character without a piece
                piece[end, row] = len(self.pieces)
                origin[end, row] = np.flatnonzero((letters[:end, row] & 0xC0) != 0x80)[-1]
        return piece, origin

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words in the order they were done, how many ids each has, and all ids in that order."""
        sizes = ends - starts
        blanks = (data[starts] == 32) & (sizes > 1) & (data[np.minimum(starts + 1, len(data) - 1)] == 32)
        single = blanks | (sizes > LATTICE_BYTES)
        done, counts, flat = [np.flatnonzero(single)], [], []
        for k in done[0]:
            flat.append(np.array(self.merge(data[starts[k]:ends[k]].tobytes().decode()), np.int32))
            counts.append([len(flat[-1])])
        for length in np.unique(sizes[~single]):
            words = np.flatnonzero(~single & (sizes == length))
            piece, origin = self.lattice(data, starts[words], int(length))
            ids = np.full((len(words), length), -1, np.int32)
            row, at = np.arange(len(words)), np.full(len(words), length)
            for step in range(length - 1, -1, -1):
                ids[row, step] = piece[at, row]
                at = origin[at, row].astype(np.int64)
                row, at = row[at > 0], at[at > 0]
                if not len(row):
                    break
            strange = (ids == len(self.pieces)).any(axis=1)
            for k in np.flatnonzero(strange):  # a character without a piece becomes its bytes
                flat.append(np.array(self.merge(data[starts[words[k]]:ends[words[k]]].tobytes().decode()), np.int32))
                counts.append([len(flat[-1])])
            ids = ids[~strange]
            done += [words[strange], words[~strange]]
            counts.append((ids >= 0).sum(axis=1))
            flat.append(ids[ids >= 0])
        return np.concatenate(done), np.concatenate([*counts, []]).astype(np.int64), np.concatenate([*flat, np.empty(0, np.int32)])

    def encode(self, texts: pa.Array, known: KnownWords) -> Iterator[pa.Array]:
        """Blocks of id lists. ``known`` holds the words met before."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), BLANK, " ")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
        for _, _, data, offsets in text_slices(texts):
            cut = data == 32
            cut[1:] &= data[:-1] != 32
            cut[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            words, first, which = np.unique(PrefixHashes(data).of(starts, ends), return_index=True, return_inverse=True)
            if len(known.index) > CACHED_WORDS:
                known.clear()
            at = known.find(words)
            new = np.flatnonzero(at < 0)
            if len(new):
                order, sizes, flat = self.encode_words(data, starts[first[new]], ends[first[new]])
                at[new[order]] = len(known.index) + np.arange(len(order))
                known.add(words[new[order]], sizes, flat)
            sizes = known.sizes[at][which]
            total = np.concatenate([[0], np.cumsum(sizes)])
            take = np.repeat(known.begins[at][which] - total[:-1], sizes) + np.arange(total[-1])
            yield pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, offsets)], pa.int32()), pa.array(known.flat[take]))

    def decode(self, lists: pa.Array) -> pa.Array:
        """Texts of id lists; bytes that are not UTF-8 become replacement characters, ids outside the vocabulary nothing."""
        sizes = np.array([len(p) for p in self.pieces] + [0])
        buffer = np.frombuffer(b"".join(self.pieces), np.uint8)
        starts = np.cumsum(sizes) - sizes
        ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, len(self.pieces))
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])
        data = buffer[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])]
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        found = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts = found.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([x.as_py().decode(errors="replace") for x in found], pa.large_string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts).cast(pa.string())


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", carry: Sequence[str] = ("doc_id",),
                  check: str | None = None) -> DataFrame:
    """Each row's ``carry`` columns with ``pieces``, the ids of its whole text. Null and empty texts have none.

    ``check`` names a further boolean column: whether the ids decode to the text. The text
    itself does not come back from the tasks. A carried column named like a result gives way to it.
    """
    carry = [c for c in carry if c not in ("pieces", check)]
    schema = T.StructType([docs.schema[c] for c in carry]).add("pieces", T.ArrayType(T.IntegerType()))
    if check:
        schema = schema.add(check, T.BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = _kept(model)
        for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, len(whole), BATCH_ROWS)):
            done = 0
            for block in coder.encode(batch.column(len(carry)), known):
                part = batch.slice(done, len(block))
                done += len(block)
                checked = [pc.equal(coder.decode(block), part.column(len(carry)).fill_null(""))] if check else []
                yield pa.RecordBatch.from_arrays([*part.columns[:len(carry)], block, *checked], schema.names)

    return docs.select(*carry, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


def decode_pieces(coded: DataFrame, model: PieceModel, pieces_col: str = "pieces", name: str = "decoded") -> DataFrame:
    """``coded`` with a text column ``name``: the text of each list of ids. A null list gives an empty text."""
    kept = [c for c in coded.columns if c != name]
    schema = T.StructType([coded.schema[c] for c in kept]).add(name, T.StringType())
    at = kept.index(pieces_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, model.decode(part.column(at))], schema.names)

    return coded.select(*kept).mapInArrow(run, schema)
