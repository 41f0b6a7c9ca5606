"""Operators that learn from labelled or plain texts, on made-up words."""

import random

import numpy as np
import pytest

from shelfwise.llm import language_mixture, pseudo_likelihood, quality_rules, toxicity, weak_quality
from shelfwise.llm.text_statistics import add_statistics

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "gen", "ut"]}
ODD = [None, "", " \n\t", "12 34 !!", "x" * 50_000, "word " * 20_000]


def speak(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def table(spark, texts, extra="score string, features int"):
    """Documents numbered from 0, with columns that operators also make."""
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}").repartition(3)


def test_languages_and_their_shares(spark):
    known = spark.createDataFrame(
        [(speak(lang, 60, i), lang) for lang in SYLLABLES for i in range(10)] + [(None, "aa"), ("x", None)],
        "text string, lang string")
    model = language_mixture.fit_languages(known)
    texts = [speak("aa", 50, "new"), speak("bb", 50, "new"),
             speak("aa", 30, "mixed") + " " + speak("bb", 90, "mixed"), *ODD]
    rows = {r.doc_id: r for r in language_mixture.identify_languages(table(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["aa", "bb", "bb", "und", "und", "und", "und"]
    assert set(rows[0].lang_shares) == {"aa"}
    assert rows[2].lang_shares["aa"] == pytest.approx(0.25, abs=0.05)
    assert rows[3].score == 0 and 0 < rows[7].score <= 1


def test_no_known_language(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    model = language_mixture.fit_languages(nothing)
    found = language_mixture.identify_languages(nothing, model)
    assert found.count() == 0
    assert language_mixture.identify_languages(table(spark, ["abc"]), model).first().lang_pred == "und"


def test_text_statistics(spark):
    texts = ["a b c a b c\nx\nx\n\n \n", "#é* | ü\x0bz y", *ODD[:3]]
    rows = {r.doc_id: r for r in add_statistics(table(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counts = [tuple(rows[i][n] for n in names) for i in range(5)]
    assert counts == [(8, 8, 0, 1, 6), (4, 8, 3, 0, 0)] + [(0, 0, 0, 0, 0)] * 3


def test_forest_respects_constraints_and_separates():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(3000) < 0.05)).astype(float)
    forest = quality_rules.fit_forest(x, y, np.array([-1, 0]))
    assert ((forest.probability(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.98
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(forest.probability(line)) <= 1e-12).all()


def test_quality_verdicts(spark):
    good = [speak("aa", 80, i) for i in range(60)]
    bad = [speak("aa", 80, i).replace(" ", "## ") for i in range(60)]
    docs = table(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(100)] + [(3, 1), (5, None), (None, 1)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert len(rows) == 126
    assert [rows[i].kept for i in range(120)] == [True] * 60 + [False] * 60
    assert all(rows[i].base_failed and not rows[i].kept for i in range(120, 126))
    nothing = quality_rules.judge_quality(docs.limit(0), labels.limit(0))
    assert nothing.count() == 0


def test_quality_without_labels(spark):
    good = [speak("aa", 80, i) for i in range(60)]
    bad = [speak("aa", 80, i).replace(" ", "## ") for i in range(20)]
    docs = table(spark, good + bad + ODD[:3])
    scorer = weak_quality.fit_weak_labels(docs)
    kept = {r.doc_id: r.kept for r in weak_quality.score_quality(docs, scorer).collect()}
    assert [kept[i] for i in range(83)] == [True] * 60 + [False] * 23
    empty = docs.limit(0)
    assert weak_quality.score_quality(empty, weak_quality.fit_weak_labels(empty)).count() == 0


def test_toxicity_and_exact_neighbours(spark):
    # "vile" and "foul" are the made-up insults of this test.
    texts = [speak("aa", 30, i) + (" Vile, " if i % 3 == 0 else "") + (" foul!" if i % 6 == 0 else "")
             for i in range(240)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(7, None), (None, 1)],
                                   "doc_id long, toxic int")
    index = toxicity.fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert [rows[i].predicted for i in range(200, 240)] == [int(i % 3 == 0) for i in range(200, 240)]
    assert rows[240].score == rows[241].score < 0.5
    assert all(e.label == 1 for e in rows[201].evidence)

    dense = np.zeros((len(index.ids), len(index.words)))
    for word in range(len(index.words)):
        postings = slice(index.start[word, 0], index.start[word, -1])
        dense[index.example[postings], word] = index.weight[postings]
    word, weight = np.arange(len(index.words)), np.full(len(index.words), 0.7)
    _, cosine = index.nearest(word, weight)
    assert cosine == pytest.approx(np.sort(dense @ weight)[::-1][:toxicity.NEIGHBOURS])
    empty = docs.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty, labels)).count() == 246


def test_rare_toxic_words_find_their_examples(spark):
    # "vile0" to "vile9" are the made-up insults of this test, each in few examples.
    texts = [speak("aa", 30, i) + (f" vile{i // 4 % 10}" if i % 4 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(table(spark, texts), labels)
    assert len(index.ids) == 200
    rows = {r.doc_id: r for r in toxicity.score_toxicity(table(spark, texts), index).collect()}
    assert all(len(rows[i].evidence) == toxicity.NEIGHBOURS for i in range(240))
    assert [rows[i].predicted for i in range(200, 240)] == [int(i % 4 == 0) for i in range(200, 240)]


def test_predictable_texts_score_higher(spark):
    phrase = "one two three four five six seven eight "
    rng = random.Random(1)
    shuffled = [" ".join(rng.sample(phrase.split(), 8) * 5) for _ in range(5)]
    docs = table(spark, [phrase * 400] * 40 + shuffled + ODD)
    model = pseudo_likelihood.fit_model(docs)
    rows = {r.doc_id: r for r in pseudo_likelihood.score_texts(docs, model).collect()}
    assert min(rows[i].score for i in range(40)) > max(rows[i].score for i in range(40, 45))
    assert (rows[45].n_words, rows[45].log_likelihood, rows[45].score) == (0, 0, None)
    assert rows[0].log_likelihood == pytest.approx(rows[0].score * 3200)
    empty = docs.limit(0)
    assert pseudo_likelihood.score_texts(empty, pseudo_likelihood.fit_model(empty)).count() == 0


@pytest.mark.parametrize("listed", [0, 200_000])
def test_rarer_words_are_less_probable_within_their_class(spark, monkeypatch, listed):
    monkeypatch.setattr(pseudo_likelihood, "LISTED", listed)
    usual = [f"w{i}" for i in range(400)]
    corpus = table(spark, [" ".join(usual[:200] * 20 + usual[200:] * 5)] * 4)
    model = pseudo_likelihood.fit_model(corpus)
    # "zq0" and so on are made-up garbled words, which the corpus lacks.
    texts = [" ".join(usual[200:]), " ".join(f"zq{i}" for i in range(200)), None]
    rows = {r.doc_id: r for r in pseudo_likelihood.score_texts(table(spark, texts), model).collect()}
    assert rows[0].score > rows[1].score + 2
    assert (rows[2].n_words, rows[2].log_likelihood, rows[2].score) == (0, 0, None)


def test_toxicity_with_text_ids(spark):
    """Made-up texts whose ids are no numbers."""
    docs = spark.createDataFrame([(f"d{i}", speak("aa", 30, i) + (" schimpf" * 3 if i % 2 else "")) for i in range(40)],
                                 "doc_id string, text string")
    labels = spark.createDataFrame([(f"d{i}", i % 2) for i in range(40)], "doc_id string, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.evidence[0].example.startswith("d") for r in rows)
    assert {e.label for r in rows if int(r.doc_id[1:]) % 2 for e in r.evidence[:5]} == {1}


def test_any_number_of_languages(spark):
    """Made-up languages of two letters each."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    langs = [(x, y) for x in letters for y in letters if x < y][:300]
    rows = [(f"{x}{y}", " ".join(["".join(random.Random(k).choices(x + y, k=6)) for k in range(40)])) for x, y in langs]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language_mixture.fit_languages(docs)
    assert len(model.languages) == 300
    found = language_mixture.identify_languages(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 290
