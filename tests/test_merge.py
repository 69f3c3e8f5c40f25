"""Latest-row selection, upserts and dimension merges are order-independent and idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.keys import surrogate_id
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.merge import assign_ids, merge_dimension
from ledgerline.operators.store import TableStore, upsert
from ledgerline.plans import dimensions, documents
from builders import doc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_breaks_ties_by_payload(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "b"), ("a", 2, "c"), ("b", 1, "z"), ("b", 1, "z")],
                               "k string, t int, v string")
    assert _rows(latest_per_key(df, ["k"], ["t", "v"])) == [("a", 2, "c"), ("b", 1, "z")]


def test_upsert_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id long, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "add"), (3, "add")], "id long, v string")
    once = upsert(target, batch, ["id"])
    twice = upsert(once, batch, ["id"])
    assert _rows(once) == _rows(twice) == [(1, "new"), (2, "keep"), (3, "add")]


def test_document_merge_keeps_newer_version_whatever_the_arrival_order(spark):
    v1 = doc("o1", "2024-01-01 10:00:00", {"_id": "o1", "s": "OPEN"})
    v2 = doc("o1", "2024-01-01 11:00:00", {"_id": "o1", "s": "CLOSED"})
    bad = doc("o1", "2024-01-01 12:00:00", '{"_id": "o1", "s": ')  # made-up truncated body
    schema = "object_id string, update_ts timestamp_ntz, object_value string"
    newer_first = documents.merge_documents(
        documents.merge_documents(None, spark.createDataFrame([v2], schema)), spark.createDataFrame([v1, bad], schema))
    older_first = documents.merge_documents(
        documents.merge_documents(None, spark.createDataFrame([v1], schema)), spark.createDataFrame([v2, bad], schema))
    assert _rows(newer_first) == _rows(older_first)
    assert '"CLOSED"' in newer_first.first().object_value


def test_document_versions_of_one_time_compete_by_their_original_text(spark):
    schema = "object_id string, update_ts timestamp_ntz, object_value string"
    # As given the first text is greater; with sorted keys the second would be.
    rows = [doc("o1", "2024-01-01 10:00:00", '{"b": 1, "a": 1}'), doc("o1", "2024-01-01 10:00:00", '{"a": 2, "b": 1}')]
    whole = _rows(documents.staged_documents(spark.createDataFrame(rows, schema)))
    for first, second in (rows, rows[::-1]):
        staged = documents.merge_documents(None, spark.createDataFrame([first], schema))
        merged = documents.merge_documents(staged, spark.createDataFrame([second], schema))
        assert _rows(merged.select(*documents.DOCUMENT_COLUMNS)) == whole


def test_user_merge_follows_documents_that_change_their_user(spark):
    schema = "object_id string, update_ts timestamp_ntz, object_value string"
    def user(object_id, ts, user_id):
        return doc(object_id, ts, {"_id": user_id, "name": f"{user_id} of {object_id}", "login": user_id})
    early = spark.createDataFrame([user("d1", "2024-01-01 10:00:00", "u1"), user("d2", "2024-01-01 10:00:00", "u2"),
                                   user("d3", "2024-01-01 11:00:00", "u2")], schema)
    # d1 now describes another user, and u2 falls back to its other document.
    late = spark.createDataFrame([user("d1", "2024-01-02 10:00:00", "u9"), user("d3", "2024-01-02 10:00:00", "u3")], schema)
    staged = documents.latest_versions(early)
    target = dimensions.dim_users(staged)
    merged = dimensions.merge_users(target, staged, late)
    assert _rows(merged) == _rows(dimensions.dim_users(documents.latest_versions(early.union(late))))


def test_merge_dimension_keeps_ids_and_removes_rejected(spark):
    target = spark.createDataFrame([("u1", "Ann"), ("u2", "Bob")], "user_id string, user_name string")
    target = target.select(surrogate_id("user_id").alias("id"), "user_id", "user_name")
    ids = {r.user_id: r.id for r in target.collect()}
    incoming = spark.createDataFrame([("u1", "Anne"), ("u3", "Cid")], "user_id string, user_name string")
    replaced = spark.createDataFrame([("u2",)], "user_id string")
    merged = {r.user_id: (r.id, r.user_name) for r in
              merge_dimension(target, incoming, ["user_id"], replaced).collect()}
    assert merged["u1"] == (ids["u1"], "Anne")
    assert "u2" not in merged
    assert merged["u3"][0] not in ids.values()


def test_assign_ids_avoids_taken_ids(spark):
    keys = spark.createDataFrame([("k1",), ("k2",)], "k string")
    taken = keys.where(F.col("k") == "k1").select(surrogate_id("k").alias("id"))
    out = {r.k: r.id for r in assign_ids(keys, ["k"], taken).collect()}
    assert out["k1"] != taken.first().id
    assert out["k2"] == keys.where(F.col("k") == "k2").select(surrogate_id("k")).first()[0]


def test_store_versions_never_overwrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write("t", spark.createDataFrame([(1,)], "a int"))
    store.write("t", first.withColumn("a", F.col("a") + 1))
    assert [r.a for r in store.read("t").collect()] == [2]
    assert sorted(p.name for p in (tmp_path / "t").iterdir()) == ["v=1", "v=2"]


def test_document_merge_shuffles_each_text_once(spark, tmp_path):
    schema = "object_id string, update_ts timestamp_ntz, object_value string"
    store = TableStore(spark, str(tmp_path))
    first = spark.createDataFrame([doc("o1", "2024-01-01", '{"b": 1, "a": 2}')], schema)
    staged = store.write("order_docs", documents.merge_documents(None, first))
    merged = documents.merge_documents(staged, first)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [r.object_value for r in merged.collect()] == ['{"a":2,"b":1}']


def test_stored_texts_are_packed_tightly(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3))
    store.append("t", spark.range(3))
    files = list(tmp_path.rglob("part-*.parquet"))
    assert files and all(".zstd." in f.name for f in files)
