"""Shared lines and collocations against SQL and plain recounts, on small made-up texts with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.collocations import Packing, mine_collocations
from ledgerline.llm.corpus_sql import COLLOCATIONS_SQL, KEPT_LINES_SQL
from ledgerline.llm.jobs import collocations, kept_lines
from ledgerline.llm.line_dedup import drop_shared_lines, kept_text
from oracle import compare


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    """Made-up texts: shared lines of many kinds, a word pair in a third of all places, nulls, blanks and one very long text."""
    common, short, exact = "The licence of this text allows any use at all", "a short line", "x" * 40
    texts = [f"{common}\nown line {i}\n{short}" for i in range(6)]
    texts += [f"  {common.upper()} \r\n\n{exact}\n{exact}\ntail", None, "", "\n\n", " ", exact, exact + "\t", "\v" + exact, exact + "\n"]
    texts += ["\n".join([f"line number {i} of a very long text, {'É' * 30}" for i in range(3000)] + [common])]
    texts += ["Éa big\tred dog runs. big red! the red dog; Big Red dog " * 4, "the cat the cat the cat\nthe", "the " * 3000 + "end", "of the of the"] * 3
    rows = [(i * 3, t, None if i % 5 == 0 else "en" if i % 5 < 3 else "und", "clash") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, keep string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("small", [True, False])
def test_kept_lines_equal_sql(spark, odd_folder, sf_small, small):
    folder = odd_folder if small else sf_small
    got, want, only_spark, only_sql = compare(kept_lines(spark, folder).drop("keep"), folder, KEPT_LINES_SQL)
    assert (only_spark, only_sql) == ([], [])


def test_kept_lines_of_repeated_and_null_ids(spark):
    line = "This made-up line is long enough to be compared"
    rows = [(1, line), (1, line), (1, "other\n" + line), (2, line), (3, line), (4, line), (None, line), (None, None)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    got = found.select("doc_id", "n_lines", "n_dropped", kept_text(F.col("text"), F.col("keep")).alias("text")).collect()
    want = [(1, 1, 1, ""), (1, 1, 1, ""), (1, 2, 1, "other"), (2, 1, 1, ""), (3, 1, 1, ""), (4, 1, 0, line), (None, 1, 1, ""), (None, 1, 0, "")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("small", [True, False])
def test_collocations_equal_sql(spark, odd_folder, sf_medium, small):
    folder = odd_folder if small else sf_medium
    got, want, only_spark, only_sql = compare(collocations(spark, folder), folder, COLLOCATIONS_SQL)
    assert (only_spark, only_sql) == ([], []) and got > 0


def test_every_phrase_is_recovered_from_its_filter():
    rng = np.random.default_rng(4)
    for vocabulary, words in ((3, 100), (40_000, 10**9), (2**21 - 1, 10**11), (2**30, 10**14)):
        packing = Packing.choose(vocabulary, words)
        ids = [rng.integers(0, vocabulary + 1, 2000) for _ in range(3)]
        part, entries = packing.pack(*ids)
        assert part.max() < 2**packing.parts
        for k in range(0, 2000, 97):
            assert [int(x[0]) for x in packing.unpack(int(part[k]), entries[k:k + 1])] == [int(i[k]) for i in ids]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert drop_shared_lines(none).count() == 0 and mine_collocations(none).count() == 0
