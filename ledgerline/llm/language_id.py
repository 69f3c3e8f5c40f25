"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
Spherical k-means splits each language's training texts into clusters, so
prose, lists and shouted text of one language need not share a centroid. A text
takes the language of the centroid with the largest cosine. It is rejected when it
lies clearly farther away than any text that centroid was learnt from; short texts,
whose few trigrams always lie far from a centroid, are granted more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_hashes import text_slices

DIMENSIONS = 4096
UNKNOWN = "und"
# Texts of fewer bytes may lie farther from their centroid, by the root of their length.
LONG_TEXT = 250


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows x dimensions: damped counts of the hashed trigrams of each whole text in lower case."""
    # A few rows at a time, since their texts are copied.
    parts = (texts.slice(k, 512) for k in range(0, len(texts), 512))
    for first, last, data, offsets in (s for part in parts for s in text_slices(pc.utf8_lower(part.fill_null("")))):
        codes = data.astype(np.uint32)
        codes = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
        rows = np.repeat(np.arange(last - first), np.diff(offsets))
        within = rows[:-2] == rows[2:]
        cells = rows[:-2][within] * DIMENSIONS + codes[within]
        counts = np.bincount(cells, minlength=(last - first) * DIMENSIONS).reshape(-1, DIMENSIONS)
        yield np.log1p(counts, dtype=np.float32)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray  # the least cosine to each centroid at which a long text is accepted

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and its cosine."""
        cosines = _normalised(counts * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from starts that lie far apart."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ _normalised(centres).T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ _normalised(centres).T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    return _normalised(centres)


def _limits(vectors: np.ndarray, long: np.ndarray, centroids: np.ndarray, margin: float) -> np.ndarray:
    """``margin`` times the least cosine between each centroid and the long texts nearest to it, or between any of these and theirs."""
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
    own = [best[long & (nearest == c)] for c in range(len(centroids))]
    least = best[long].min(initial=1) if long.any() else best.min(initial=1)
    return margin * np.array([o.min() if len(o) else least for o in own])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [row.astype(np.float16).tobytes() for block in trigram_counts(batch.column(1)) for row in block]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary()), pc.binary_length(batch.column(1)).cast(pa.int64())],
                                         ["lang", "counts", "size"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 400, clusters: int = 4, margin: float = 0.8) -> LanguageModel:
    """Learn centroids from at most ``per_language`` whole texts of each language, drawn by a hash of the id.

    Rows without text, letters or language teach nothing. The sample bounds what the
    driver receives: one vector of fixed size per drawn text. ``margin`` sets how much farther than
    those learnt from a text may lie from its centroid. If no row is usable, the model has no languages.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    chance = F.lit(0.0)
    for lang, n in counts.items():
        chance = F.when(F.col(lang_col) == lang, min(1.0, 1.25 * per_language / n)).otherwise(chance)
    drawn = (usable.where(draw < chance).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
             .mapInArrow(_sample_counts, "lang string, counts binary, size bigint").collect())
    if not drawn:
        return LanguageModel((), np.empty((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.empty(0))
    names = np.array([r["lang"] for r in drawn])
    rows = np.stack([np.frombuffer(r["counts"], np.float16) for r in drawn]).astype(np.float32)
    order = np.lexsort([rows.sum(axis=1), names])
    names, rows, sizes = names[order], rows[order], np.array([r["size"] for r in drawn])[order]
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _normalised(rows * idf)
    found = {lang: _clusters(vectors[names == lang][:: max(1, (names == lang).sum() // per_language)], clusters)
             for lang in sorted(set(names))}
    centroids = np.vstack(list(found.values()))
    return LanguageModel(tuple(str(lang) for lang, c in found.items() for _ in c), centroids, idf,
                         _limits(vectors, sizes >= LONG_TEXT, centroids, margin))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each row's ``carry`` columns with ``language``, ``similarity`` (0 to 1) and ``accepted``.

    The whole text counts. A null text, or one without a letter, is ``und`` with
    similarity 0 and not accepted; any other text gets the nearest learned language and
    is accepted if the cosine reaches the centroid's limit. A model without languages
    calls every text ``und``. A carried column named like a result gives way to it.
    """
    languages = np.array(model.languages)
    found = "language string, similarity double, accepted boolean"

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if len(languages) and len(texts):
                best, cosine = (np.concatenate(x) for x in zip(*map(model.nearest, trigram_counts(texts))))
                score = pc.if_else(known, pa.array(cosine, pa.float64()), 0.0)
                named = pc.if_else(known, pa.array(languages[best], pa.string()), UNKNOWN)
                sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                accepted = pc.and_(known, pa.array(cosine >= model.limits[best] * np.minimum(1, np.sqrt(sizes / LONG_TEXT))))
            else:
                score, named = pa.array(np.zeros(len(texts))), pa.array([UNKNOWN] * len(texts), pa.string())
                accepted = pa.array(np.zeros(len(texts), bool))
            yield pa.StructArray.from_arrays([named, score, accepted], ["language", "similarity", "accepted"])

    # Only the text goes to Python, and only the result comes back.
    judged = F.arrow_udf(judge, found)(F.col(text_col).cast("string"))
    carry = [c for c in carry if c not in ("language", "similarity", "accepted")]
    return docs.select(*carry, judged.alias("_found")).select(*carry, "_found.*")
