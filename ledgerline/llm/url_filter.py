"""Exact URL rules in a cascade of Bloom filters.

A plain Bloom filter also admits some keys that nobody listed. Here the complete
universe of keys is known, so a second filter holds just those false positives, a
third the listed keys that the second one wrongly excludes, and so on until none is
left. Reading the levels in turn answers exactly for every key of the universe,
without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import BitFilter
from ledgerline.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Cascade:
    """Filters in turn of listed keys and of those wrongly held or missed by the levels before."""

    levels: tuple[BitFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """From tables with one key column. The filters' size follows the list, and the universe only by its logarithm."""
        key = listed.columns[0]
        listed = listed.where(F.col(key).isNotNull()).distinct()
        size, whole = listed.count(), universe.count()
        if not size:
            return cls(())
        others = universe.toDF(key).where(F.col(key).isNotNull())
        chance = min(0.5, size / (1.5 * max(whole, 1)))  # the first level lets through about as many others as are listed
        levels = [_level(listed, size, chance, 0)]
        held = stored(others.where(levels[0].holds(key)).distinct().join(listed, key, "left_anti"), "held")
        inside, outside = held, listed
        while count := inside.count():
            levels.append(_level(inside, count, 0.5, len(levels)))
            inside, outside = outside.where(levels[-1].holds(key)), inside
        return cls(tuple(levels))

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed. A null key is not."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[depth].holds(key), answer).otherwise(F.lit(depth % 2 == 1))
        return F.when(key.isNull(), F.lit(False)).otherwise(answer)


def _level(keys: DataFrame, count: int, chance: float, seed: int) -> BitFilter:
    hashes = max(1, round(-log2(chance)))
    return BitFilter.build(keys, max(64, ceil(-count * log(chance) / log(2) ** 2)), hashes, seed)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], UPPER, UPPER.lower()), parts[1]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (existing columns of these names are replaced).

    A rule is (``block`` or ``allow``, host, path). It fits its host and all subdomains
    if the URL's path starts with the rule's; the longest one wins. A URL that no rule
    fits is on no list: its rule is null and the verdict ``allow``. Every URL is cut to the
    shapes that rules have (so many host labels, so long a path), and these keys are the
    universe of one cascade for blocked and one for allowed rules.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    judged = pages.withColumn("host", host).withColumn("path", path)
    shapes = sorted({(r[1].count(".") + 1, len(r[2])) for r in rules})
    keys = []
    for labels, length in shapes:
        suffix = F.substring_index("host", ".", -labels)
        start = F.substr(F.col("path"), F.lit(1), F.lit(length))
        fits = (F.col("host") != "") & (F.length("path") >= length)
        keys.append(F.when(fits, F.concat(suffix, start)))
    if not keys:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit("allow"))
    universe = judged.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    spark = pages.sparkSession
    verdicts = {}
    for verdict in ("block", "allow"):
        listed = [(h + p,) for v, h, p in rules if v == verdict]
        verdicts[verdict] = Cascade.build(spark.createDataFrame(listed, "key string"), universe)

    def judge(key: Column) -> Column:
        verdict = F.when(verdicts["block"].lists(key), "block").when(verdicts["allow"].lists(key), "allow")
        return F.when(verdict.isNotNull(), F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict")))

    return (judged.withColumn("_best", F.array_max(F.transform(F.array(*keys), judge)))
            .withColumn("rule", F.col("_best.rule")).withColumn("verdict", F.coalesce("_best.verdict", F.lit("allow"))).drop("_best"))
