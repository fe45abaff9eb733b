"""Text operators on small rows against plain-Python versions; all texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from topiclake.llm import jaccard
from topiclake.llm.decontamination import find_contamination, remove_spans
from topiclake.llm.jaccard import join_similar
from topiclake.llm.language import identify_language
from topiclake.llm.quality import score_quality
from topiclake.llm.repeats import remove_repeats
from topiclake.llm.sharding import assign_slots, load_slot_map, save_slot_map, shard_documents
from topiclake.llm.toxicity import score_toxicity

SCHEMA = "doc_id bigint, text string, k string, n bigint, a string, id string"


def table(spark, texts):
    """Extra columns have names that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "the", "The", "漢字"]
    fresh = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, shared = fresh(120), fresh(30)
    out = [None, "", " \t\n", "one", "one", "one two three", " ".join(base), " ".join(base), "\n".join(base)]
    for k in range(12):
        copy = list(base)
        for _ in range(k):
            copy[draw.randrange(len(copy))] = "new"
        out.append(" ".join(copy))
        out.append(" ".join(fresh(20) + shared + fresh(20)))
    return [*out, "the " * 60, " ".join(fresh(9000)) + " " + " ".join(base)]


def test_repeats_match_a_scan_of_all_windows(spark, texts):
    got = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert (got[i].text or "").split() == [w for at, w in enumerate(words) if at not in gone]
    assert got[0].text is None


def test_similar_texts_match_all_pairs(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_shingle_matrix_finds_all_links_by_itself(spark, texts, monkeypatch):
    draw = random.Random(6)
    for n in (3, 7, 12, 40, 90):
        base = [f"v{draw.randrange(300)}" for _ in range(n)]
        for edits in range(5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(n)] = f"u{draw.randrange(300)}"
            texts = [*texts, " ".join(copy), " ".join([*copy, "end"])]
    groups = lambda: {r.doc_id: r.component_id for r in join_similar(table(spark, texts)).collect()}
    usual = groups()
    monkeypatch.setattr(jaccard, "_links", lambda pairs, sets, percent: pairs.select("a", "b").limit(0))
    assert groups() == usual
    assert len(set(usual.values())) < len(texts) - 20


def test_a_common_passage_brings_no_texts_together(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join([passage, *(f"own{k}_{i}" for i in range(20))]) for k in range(150)]
    opened, compare = [], jaccard._group_links

    def counted(asked, *others):
        opened.append(asked.count())
        return compare(asked, *others)

    monkeypatch.setattr(jaccard, "_group_links", counted)
    assert all(r.doc_id == r.component_id for r in join_similar(table(spark, texts)).collect())
    assert opened == [0]


@pytest.mark.parametrize("largest_sent", [1 << 20, 0])
def test_contamination_covers_windows_and_short_items(spark, largest_sent):
    words = [f"v{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, "Alpha, beta!"), (3, None), (4, "?!"), (2, "ÉTÉ x")], "item_id bigint, text string")
    docs = table(spark, [None, "", "x " + "-".join(words[:11]) + " y", " ".join(words[:9]), "so ALPHA beta", "été x", "ÉTÉ X"])
    found = find_contamination(docs, items, largest_sent=largest_sent)
    got = {r.doc_id: (r.n_words, r.hits, r["items"], r.contaminated) for r in found.collect()}
    assert got == {0: (0, [], [], False), 1: (0, [], [], False), 2: (13, list(range(2, 13)), ["1"], True), 3: (9, [], [], False),
                   4: (3, [2, 3], ["2"], True), 5: (2, [], [], False), 6: (2, [1, 2], ["2"], True)}
    assert {r.doc_id: r.text for r in remove_spans(docs, found).collect()}[2] == "x y"


@pytest.mark.parametrize("largest_sent", [1 << 20, 0])
def test_contamination_matches_a_scan_of_all_windows(spark, texts, largest_sent):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passages = [(n, " ".join(texts[k].split()[at:at + size])) for n, (k, at, size) in enumerate(
        [(6, 0, 40), (6, 30, 11), (10, 25, 10), (5, 0, 2), (12, 3, 4), (-1, 500, 90)])]
    items = spark.createDataFrame([*passages, (3, texts[6]), (None, "one")], "item_id bigint, text string")
    windows = set()
    for item, text in [*passages, (3, texts[6]), (None, "one")]:
        words = split(text)
        size = min(10, len(words))
        windows |= {(item, tuple(words[i:i + size])) for i in range(len(words) - size + 1)}
    got = {r.doc_id: r for r in find_contamination(table(spark, texts), items, largest_sent=largest_sent).collect()}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at + 1, at + len(window) + 1))
                    found |= {str(item)} - {"None"}
        assert (got[i].n_words, got[i].hits, got[i]["items"]) == (len(words), sorted(hit), sorted(found))


def test_models_learn_and_score_empty_texts(spark):
    good, bad = "plain words about many things number {} here", "awful AWFUL !!! $$$ {} awful"
    docs = table(spark, [None, "", *[(bad if i % 4 == 0 else good).format(i) for i in range(400)]])
    labels = docs.where("doc_id > 1").select("doc_id", F.when((F.col("doc_id") - 2) % 4 == 0, 0).otherwise(1).alias("label"))
    train = labels.where("doc_id % 5 <> 0").unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, label int"))
    for score, up in ((score_quality, 1), (score_toxicity, 0)):
        rows = score(docs, train.withColumn("label", F.when(F.lit(up) == 1, F.col("label")).otherwise(1 - F.col("label")))).collect()
        assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
        held = {r.doc_id: r.score for r in rows if r.doc_id > 1 and r.doc_id % 5 == 0}
        assert all((s > 0.5) == (((i - 2) % 4 != 0) == (up == 1)) for i, s in held.items())
        assert score(docs.limit(0), train).count() == 0


def test_language_of_known_and_unseen_words(spark):
    docs = spark.createDataFrame([(1, "the thing and the other", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "x", None)],
                                 "doc_id bigint, text string, lang string")
    asked = table(spark, [None, "12 !", "the other", "hunde katzen", ""])
    got = {r.doc_id: r.lang_pred for r in identify_language(asked, docs).collect()}
    assert got == {0: "und", 1: "und", 2: "en", 3: "de", 4: "und"}
    assert {r.lang_pred for r in identify_language(asked, docs.limit(0)).collect()} == {"und"}


def test_shards_are_even_and_slots_stay(spark, texts, tmp_path):
    docs = table(spark, ["word " * (i % 50) for i in range(2000)] + [None])
    rows = shard_documents(docs, 4).collect()
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == 2001 and max(sizes) - min(sizes) < 260
    slots = {s: 100 + s % 7 for s in range(1000)}
    before = assign_slots(slots, 4)
    after = assign_slots(slots, 5, before)
    load = [sum(slots[s] for s in slots if after[s] == k) for k in range(5)]
    assert max(load) - min(load) < 0.02 * max(load)
    assert sum(before[s] != after[s] for s in slots) < 260
    for version, shard_of in ((1, before), (2, after)):
        save_slot_map(spark, shard_of, str(tmp_path / "map"), version)
    assert load_slot_map(spark, str(tmp_path / "map")) == (2, after)
    assert load_slot_map(spark, str(tmp_path / "map"), 1) == (1, before)


@pytest.mark.parametrize("operator", [remove_repeats, join_similar, lambda d: shard_documents(d, 3)])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, ["x"]).limit(0)).count() == 0
