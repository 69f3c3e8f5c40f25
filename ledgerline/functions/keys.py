"""Surrogate keys for dimensions.

A dimension's surrogate id is the first 60 bits of the MD5 digest of its
natural key text, as a non-negative bigint. It is a pure function of the key,
so reruns, batch splits and partitioning all give a key the same id without
any lookup, sequence or single-partition numbering, and any engine with MD5
computes the same value. A composite key is the text of its parts joined by
'/'. Collisions are possible in principle (about 0.4% odds for one collision
among 10^8 keys) and are reported by the surrogate key check;
``ledgerline.operators.merge.assign_ids`` resolves one against ids already
stored by re-hashing the new key with a salt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digest_id(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def natural_key(*parts: Column | str) -> Column:
    """The key text: one part as it is, several joined by '/'."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return cols[0] if len(cols) == 1 else F.concat_ws("/", *cols)


def surrogate_id(*parts: Column | str) -> Column:
    """Stable non-negative bigint id for a natural key made of ``parts``."""
    return _digest_id(natural_key(*parts))


def salted_id(salt: Column, *parts: Column | str) -> Column:
    """Alternative id for a key whose plain id is already taken."""
    return _digest_id(F.concat(salt.cast("string"), F.lit("#"), natural_key(*parts)))
