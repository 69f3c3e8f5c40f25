"""Latest row per key.

``latest_per_key`` keeps, for each key, the row that is greatest in a given
ordering. It is a hash aggregate of ``max(struct(order..., payload...))``, so
it combines on the map side before the shuffle: a key holding a third of all
rows costs one partial aggregate per task, never one huge group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """For each ``keys`` value, the row greatest in ``order`` (ties: greatest payload).

    Columns in ``order`` and ``payload`` must be orderable (no variant or map).
    Exact repeated rows collapse to one.
    """
    keys = list(keys)
    order = list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    cols = order + [c for c in payload if c not in order]
    winner = F.max(F.struct(*cols)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])
