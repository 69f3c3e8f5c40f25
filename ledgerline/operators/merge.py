"""Type-1 dimension merges that keep surrogate ids.

A dimension merge replaces the attributes of changed keys in place, adds new
keys and removes keys whose newest source version no longer qualifies. A key
already in the dimension keeps its id. A new key gets its hash id unless that
id is taken in the dimension, in which case it is re-hashed with a salt until
free; collisions are rare, so the loop almost never runs more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import salted_id, surrogate_id

MAX_SALT_ROUNDS = 16


def assign_ids(new_keys: DataFrame, keys: list[str], taken: DataFrame) -> DataFrame:
    """Ids for ``new_keys`` (distinct key rows) that are unused in ``taken`` (one ``id`` column).

    Keys whose hash is free keep it; the rest are salted and tried again.
    Among new keys sharing a hash, the smallest key keeps it.
    """
    pending = new_keys.select(*keys).distinct()
    used = taken.select("id")
    done = None
    for salt in range(MAX_SALT_ROUNDS):
        cand = pending.withColumn("id", surrogate_id(*keys) if salt == 0 else salted_id(F.lit(salt), *keys))
        free = cand.join(used, "id", "left_anti")
        # Within this round a hash shared by several new keys goes to the smallest key.
        first = free.groupBy("id").agg(F.min(F.struct(*keys)).alias("_k"))
        won = first.select("id", *[F.col(f"_k.{k}").alias(k) for k in keys])
        done = won if done is None else done.unionByName(won)
        pending = pending.join(won.select(*keys), keys, "left_anti")
        if pending.limit(1).count() == 0:
            return done
        used = used.unionByName(won.select("id"))
    raise RuntimeError("could not find free surrogate ids")


def merge_dimension(target: DataFrame, incoming: DataFrame, keys: list[str],
                    replaced: DataFrame | None = None) -> DataFrame:
    """Type-1 merge of ``incoming`` rows into the dimension ``target`` on ``keys``.

    ``incoming`` holds the new attributes (without ids). ``replaced`` lists
    keys whose newest version changed; those without an incoming row leave
    the dimension. Existing keys keep their id; new keys get unused ids.
    """
    attrs = [c for c in incoming.columns if c != "id"]
    incoming = incoming.select(*attrs)
    changed = incoming.select(*keys)
    if replaced is not None:
        changed = changed.unionByName(replaced.select(*keys)).distinct()
    kept = target.join(changed, keys, "left_anti")
    old_ids = target.select("id", *keys)
    with_old = incoming.join(old_ids, keys, "left")
    existing = with_old.where(F.col("id").isNotNull())
    fresh = with_old.where(F.col("id").isNull()).drop("id")
    fresh_ids = assign_ids(fresh.select(*keys), keys, target.select("id"))
    added = fresh.join(fresh_ids, keys)
    cols = target.columns
    return kept.select(*cols).unionByName(existing.select(*cols)).unionByName(added.select(*cols))
