"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

from corpus_pipeline import known_language, one_of_each_group, without_benchmarks, without_repeats

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def words(name, n=100, changed=()):
    return " ".join(f"{name}{'new' if i in changed else ''}{i}" for i in range(n))


def kept(found):
    return sorted((r.doc_id is None, r.doc_id, r.text) for r in found.collect())


def test_near_copies_with_two_of_a_hundred_words_changed_are_dropped(spark):
    """They share 0.811 of their runs of five words, but only 0.848 of those of four."""
    docs = corpus(spark, [(1, words("a")), (2, words("a", changed=(30, 60))), (3, words("b"))])
    assert [r[1] for r in kept(one_of_each_group(spark, docs, ""))] == [1, 3]


def test_texts_with_letters_stay_when_no_language_is_known(spark):
    docs = corpus(spark, [(1, "a plain text"), (2, "12 + 34"), (3, None), (4, "漢字"), (5, "")], lang=None)
    assert [r[1] for r in kept(known_language(spark, docs, ""))] == [1, 4]


def test_repeated_rows_are_kept_once_and_not_multiplied(spark):
    rows = [(1, words("a"))] * 3 + [(2, "short")] * 3 + [(3, "")] * 3 + [(4, words("b")), (4, words("c"))]
    once = sorted({(False, *r) for r in rows})
    assert kept(one_of_each_group(spark, corpus(spark, rows), "")) == once
    assert kept(without_repeats(spark, corpus(spark, [r[1:] for r in once]), "")) == once
    assert len(kept(without_repeats(spark, corpus(spark, rows), ""))) == 1 + 3 + 3 + 2


def test_rows_without_an_id_are_judged_like_others(spark, tmp_path):
    item, shared, own = words("q", 12), words("c", 30), words("d", 60)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus(spark, [(1, words("a")), (None, words("a", changed=(30, 60))), (None, words("b")), (None, f"{item} end"),
                          (None, "12"), (2, shared), (None, f"{shared} {own}")])
    for stage in (known_language, one_of_each_group, without_repeats, without_benchmarks):
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), SCHEMA)
    assert kept(docs.where("doc_id is not null")) == [(False, 1, words("a")), (False, 2, shared)]
    assert {r.text for r in docs.where("doc_id is null").collect()} == {words("b"), own}
