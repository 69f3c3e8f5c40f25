"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, mix_by_weight
from ledgerline.llm import ngram_join, personal_data, sketches
from ledgerline.llm.exact_dedup import exact_copies
from ledgerline.llm.language_id import fit_languages, identify_languages
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.passages import repeated_passages
from ledgerline.llm.piece_coder import KnownWords, PieceModel
from ledgerline.llm.sharding import assign_shards, jump_hash
from ledgerline.llm.storage import stored
from ledgerline.llm.text_hashes import mix, shingle_sets, word_hashes
from ledgerline.llm.url_filter import judge_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa") for b in ("n", "dor", "vi", "pe", "lish", "mo", "")]
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose with exact copies, near copies, a shared passage, and empty, blank and null texts."""
    rng = random.Random(5)
    base = [_prose(rng, n) for n in (80, 120, 60, 200, 4, 5, 1, 90)]
    near = []
    for k in range(90):  # more near copies than a short list holds
        words = base[0].split()
        words[k % 80] = f"edit{k}"
        near.append(" ".join(words))
    passage = _prose(rng, 60)
    return [*base, base[1], base[1].upper(), *near, _prose(rng, 30) + " " + passage + " " + _prose(rng, 30),
            _prose(rng, 25) + " " + passage + " " + _prose(rng, 50), None, "", "  \n", "a", "a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_jaccard_components_equal_all_pairs(docs, texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_around_frequent_passages(spark):
    """Made-up texts that share one of two long passages and differ in tails of several lengths."""
    rng = random.Random(5)
    start = [f"p{k}" for k in range(40)]
    passages = [start, [*start[:34], *(f"q{k}" for k in range(6))]]
    texts = [" ".join([*passages[k % 2], *(f"t{rng.random()}" for _ in range(rng.choice([1, 3, 5, 8, 11, 14, 40])))]) for k in range(300)]
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if root[a] != root[b] and 4 * both >= 3 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(root)


def test_dissimilar_versions_of_one_text_are_not_written_as_pairs(spark, monkeypatch):
    """Made-up versions of one text, most of them just too different to link: stored pairs stay in proportion to the texts."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(400):
        words = list(base)
        for at in rng.sample(range(150), 5 if k % 2 else 2):
            words[at] = f"edit{k}-{at}"
        texts.append(" ".join(words))
    written = []

    def counted(df, name):
        out = stored(df, name)
        if name == "pairs":
            written.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    found = jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    sets = [_shingles(t) for t in texts]
    alone = {i for i, a in enumerate(sets) if not any(4 * len(a & b) >= 3 * len(a | b) for j, b in enumerate(sets) if i != j)}
    assert len(alone) > 50
    assert alone <= {r.doc_id for r in found if r.component_id == r.doc_id}
    assert sum(written) <= 2 * len(texts)


def test_exact_copies_keep_the_largest_id_once(docs, texts):
    rows = exact_copies(docs.union(docs.where("doc_id = 9")), carry=["doc_id"]).collect()
    assert len(rows) == len(texts) + 1
    equal = {}
    for i, t in enumerate(texts):
        equal.setdefault(t or "", []).append(i)
    assert all(r["keep_id"] == max(equal[texts[r["doc_id"]] or ""]) for r in rows)
    assert sorted(r["doc_id"] for r in rows if r["kept"]) == sorted(max(ids) for ids in equal.values())


def test_passages_in_other_sentences_are_found(docs, texts):
    rows = repeated_passages(docs).collect()
    shared = [i for i, t in enumerate(texts) if t and len(t.split()) in (120, 135)]
    assert set(shared) <= {r["doc_id"] for r in rows}
    assert not {2, 3, 7} & {r["doc_id"] for r in rows}


def test_similar_paragraphs_around_a_common_phrase_are_linked(spark):
    # Made-up texts: all begin with one phrase, and each has a partner that ends in another word.
    # Words whose hashes rise are never cut apart, so each text is one paragraph.
    made = [f"w{i}" for i in range(20_000)]
    starts = np.cumsum([0, *map(len, made)])
    ranks = mix(word_hashes(np.frombuffer("".join(made).encode(), np.uint8), starts)[0])
    made = [made[i] for i in np.argsort(ranks)]
    phrase, rng, texts = made[:12], random.Random(11), []
    for _ in range(300):
        *own, last, other = (made[i] for i in sorted(rng.sample(range(12, len(made)), 9)))
        texts += [" ".join([*phrase, *own, last]), " ".join([*phrase, *own, other])]
    groups = {}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect():
        groups.setdefault(r["passage_id"], []).append(r["doc_id"])
    assert sorted(map(sorted, groups.values())) == [[i, i + 1] for i in range(0, len(texts), 2)]


def test_shards_move_only_to_the_new_one(docs):
    keys = np.arange(20_000, dtype=np.int64) * 7919
    for n in (1, 2, 8, 40):
        old, new = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert set(new[old != new]) <= {n}
        assert abs((old != new).mean() - 1 / (n + 1)) < 0.02
    slots = {}
    for r in assign_shards(docs.select("doc_id"), "doc_id", 4).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_reaches_targets_within_epochs(docs):
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r["repeats"] <= 2 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["repeats"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)


def test_personal_data_matches_plain_search(spark):
    # Made-up addresses and numbers.
    texts = ["x@y.zz and a@b@c.com", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 +12",
             "é😀 q@r.st", None, "", "9" * 3000, "a" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r[0]: r[1] for r in personal_data.find_personal_data(rows).select("doc_id", personal_data.as_text(F.col("protected"))).collect()}
    assert found == {0: "email:0:6,email:13:20", 1: "ip:0:7,ip:8:15", 2: "card:0:19", 3: "phone:0:17", 4: "email:3:9", 5: "", 6: "", 7: "", 8: ""}


def test_term_beside_a_value_is_removed(spark):
    # Made-up names and addresses.
    rng = random.Random(1)
    told = [f"{_prose(rng, 6)} Zebulon writes from zeb@mail.example {_prose(rng, 4)}" for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(told + [_prose(rng, 12) for _ in range(40)])), "doc_id int, text string")
    clean = personal_data.redact(F.col("text"), F.concat("protected", "terms"))
    got = {r[0]: r[1] for r in personal_data.find_personal_data(rows).select("doc_id", clean).collect()}
    assert all("Zebulon" not in got[i] and "[EMAIL]" in got[i] for i in range(5))


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://b.net/", "http://b.net", "ftp://example.com/de/x#y", "x.org/fr/", "http://m.org/fr/", None, "://", "http://badexample.com/de/"]
    rules = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
    got = [(r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"), (None, "allow"),
                   ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_sketches_estimate_similarity(spark):
    rng = random.Random(2)
    whole = _prose(rng, 3000)
    part = " ".join(whole.split()[:1500])
    row = spark.createDataFrame([(whole, part, None)], "a string, b string, c string").select(
        *[sketches.sketch(sketches.shingle_hashes(F.col(c))).alias(c) for c in "abc"])
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    near, inside, empty = row.select(sketches.likeness(a, b), sketches.containment(b, a), F.size(c)).first()
    assert near == pytest.approx(0.5, abs=0.06) and inside > 0.99 and empty == 0


def test_languages_held_out(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.where(held), fit_languages(docs.where(~held)), carry=["lang"]).where("lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["language"] for r in found]) > 0.95
    assert np.mean([r["accepted"] for r in found]) > 0.98


def test_unlearnt_languages_and_random_letters_are_rejected(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("length(text) >= 250")
    model = fit_languages(docs.where("lang <> 'de'"))
    rejected = identify_languages(docs.where("lang = 'de'"), model).agg(F.avg((~F.col("accepted")).cast("int"))).first()[0]
    assert rejected > 0.7
    rng = random.Random(9)
    letters = [("".join(rng.choice("abcdefghijklmnopqrstuvwxyz     ") for _ in range(n)),) for n in (50, 300, 2000) for _ in range(30)]
    noise = identify_languages(spark.createDataFrame(letters, "text string"), model, carry=[])
    assert noise.where("accepted").count() <= 2


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (3, "1 2 3", "en")], "doc_id int, text string, lang string")
    for rows, n in ((docs, 3), (docs.where("false"), 0)):
        found = identify_languages(rows, fit_languages(rows), carry=["doc_id"]).collect()
        assert [(r["language"], r["similarity"], r["accepted"]) for r in found] == [("und", 0.0, False)] * n


def test_pieces_equal_the_library_and_decode_back():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "Hello  world", "a\n\n b\tc", "日本語 😀 é", "aaaaaaaaaaaaa", " " * 37 + "end ", "x" * 400, "1.2.3 the the"]
    model = PieceModel.load(path)
    got = [x for block in model.encode(pa.array([*texts, None]), KnownWords()) for x in block.to_pylist()]
    assert got == [*sentencepiece.SentencePieceProcessor(model_file=path).encode(texts), []]
    assert model.decode(pa.array(got, pa.list_(pa.int32()))).to_pylist() == [*texts, ""]


def test_stages_judge_rows_with_null_or_repeated_ids_on_their_own(spark):
    # Made-up texts: a near copy shares its id with a text of its own, and two rows have no id.
    rng = random.Random(3)
    first, own, *unnamed = (_prose(rng, 80) for _ in range(4))
    rows = [(1, first), (2, first + " end"), (2, own), (None, unnamed[0]), (None, unnamed[1]), (None, own + " end")]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    kept = drop_near_copies(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, first), (2, own), (None, unnamed[0]), (None, unnamed[1])}
    # One source alone gets 1.5 times its words, so every text stays at least once.
    assert {r["text"] for r in mix_by_weight(spark, docs, "").collect()} == {t for _, t in rows}


def test_empty_table(docs):
    none = docs.where("false")
    for result in (jaccard_components(none), exact_copies(none, carry=["doc_id"]), repeated_passages(none), mix_sources(none),
                   assign_shards(none.select("doc_id"), "doc_id", 3), personal_data.find_personal_data(none)):
        assert result.count() == 0


def test_shingles_of_many_texts_need_little_memory():
    texts = pa.array([" ".join(f"w{(k * j) % 9973}" for j in range(20_000)) for k in range(1, 61)])  # made-up words
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
