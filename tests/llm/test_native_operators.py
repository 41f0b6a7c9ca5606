"""Operators made of built-in expressions only."""

import hashlib
import re

import pytest

from shelfwise.llm import decontamination, reply_trees, url_filter


def split(text):
    return re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u3040-\u30ff\u4e00-\u9fff]+", (text or "").lower())


def shingles(text, n=5):
    words = split(text)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_leaks_equal_comparing_all_pairs(spark, invent):
    items = {i: " ".join(invent(n, i)) for i, n in enumerate((5, 6, 9, 17, 40, 64, 200))}
    items |= {90: "Rather short", 91: None, 92: items[3], 93: "東京都の人口は約千四百万人です。", 94: "...", 95: "何"}
    texts = [" ".join(invent(300, "a")) + f" {t}. " + " ".join(invent(30, "b")) for t in items.values()]
    partly = items[4].split()
    texts += [" ".join(partly[:k]) for k in range(30, 40)] + [None, "", items[5].upper().replace(" ", " - ")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 1)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {}
    for j, x in items.items():
        size = min(5, len(split(x)))
        own = shingles(x, size) if size else set()
        expected |= {(i, j): len(shingles(t, size) & own) for i, t in enumerate(texts)
                     if own and len(shingles(t, size) & own) >= 0.8 * len(own)}
    found = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id): r.n_shared for r in found} == expected
    assert len(found) == len(expected) > 8
    long_ones = decontamination.find_leaks(docs, bench, least_words=3).collect()
    assert {r.item_id for r in found} - {r.item_id for r in long_ones} == {90, 95}
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTP://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/enx", "example.net", "/enx", "net/"),
    ("https://notexample.com/de/2#a", "notexample.com", "/de/2", None),
    ("x://example.com/de/?q", "example.com", "/de/", "example.com/de/"),
    ("https://m.example.org/fr/x", "m.example.org", "/fr/x", "org/fr/"),
    ("https://É.org?a://b", "É.org", "", None), ("http://a.net", "a.net", "", None),
    ("no scheme.net/", "", "", None), ("", "", "", None), (None, "", "", None)])
def test_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, rule string")
    row = url_filter.judge_urls(pages).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ("allow", "block")


def test_other_urls_follow_the_trees(spark):
    """Made-up hosts; the last two have words that are on no list."""
    urls = [f"https://{a}-{b}{i}.shop.com/offer" for i in range(20) for a in ("casino", "pills") for b in ("win", "now")]
    urls += [f"https://{name}{i}.shop.com/offer" for i in range(80) for name in ("news", "gardening")]
    asked = ["https://casino-win.org/fr/x", "https://news.net/a", "https://easy-money7.shop.com/offer",
             "https://history7.shop.com/offer"]
    pages = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    taught = url_filter.host_labels(pages.where(pages.page_id < len(urls)))
    rows = {r.page_id: r.verdict for r in url_filter.judge_urls(pages.repartition(5), labelled=taught).collect()}
    assert [rows[i] for i in (0, len(urls) - 1)] == ["block", "allow"]
    assert [rows[len(urls) + i] for i in range(4)] == ["allow", "block", "block", "allow"]
    labelled = spark.createDataFrame([(u, "allow") for u in urls], "url string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(pages, labelled=labelled).where("rule is null").collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_plain_conversations_read_back(spark):
    # Made-up turns that try to break the template.
    turns = [("user", "a <|end|> b\\l"), ("assistant", "<|turn|>user<|says|>\\s\\"), ("user<|", "<"),
             ("assistant", ""), (None, None), ("assistant", "é𝄞")]
    rows = [(1, i, *t) for i, t in enumerate(turns)] + [(2, None, "assistant", "x"), (2, 5, "user", "y"),
                                                        (2, 5, "user", "y")]
    plain = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    made = reply_trees.format_replies(reply_trees.as_replies(plain))
    found = {r.tree_id: r for r in reply_trees.digests(made).collect()}
    whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    learnt = "".join(t for r, t in turns if r == "assistant")
    assert found[1].n_turns == 6 and found[2].n_turns == 3
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (
        len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert reply_trees.digests(reply_trees.format_replies(reply_trees.as_replies(plain.limit(0)))).count() == 0


def test_best_branches_of_a_tree(spark):
    edges = [(1, None, 0.0), (2, 1, 5.0), (3, 1, 1.0), (4, 3, 1.0), (5, 4, 9.0), (6, 3, 0.5), (7, 99, 2.0)]
    messages = spark.createDataFrame([(8, i, p, "user", str(i), s) for i, p, s in edges],
                                     "tree_id long, message_id long, parent_id long, role string, "
                                     "text string, score double")
    made = reply_trees.format_replies(messages, branches=3).withColumn("turns", reply_trees.read_back())
    paths = {r["rank"]: [t.text for t in r.turns] for r in made.collect()}
    assert paths == {1: ["1", "3", "4", "5"], 2: ["1", "2"], 3: ["7"]}


def test_every_message_is_on_a_path(spark):
    """A tree without an id, and messages that name themselves or a later one."""
    rows = [(None, 1, None, "a"), (None, 2, 1, "b"), (5, 1, 1, "self"), (5, 2, 3, "later"), (5, 3, 2, "last")]
    messages = spark.createDataFrame([(t, i, p, "user", text, 0.0) for t, i, p, text in rows],
                                     "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = reply_trees.format_replies(messages, branches=9).withColumn("turns", reply_trees.read_back())
    assert sorted((r.tree_id or 0, [t.text for t in r.turns]) for r in made.collect()) == [
        (0, ["a", "b"]), (5, ["later", "last"]), (5, ["self"])]
    plain = spark.createDataFrame([(None, 0, "user", "x"), (None, 1, "assistant", "y")],
                                  "conv_id long, turn long, role string, text string")
    row = reply_trees.digests(reply_trees.format_replies(reply_trees.as_replies(plain))).first()
    assert (row.tree_id, row.n_turns, row.loss_chars) == (None, 2, 1)
