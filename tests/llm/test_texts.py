"""Toxicity, quality, licence notices and page texts on small made-up inputs."""

from __future__ import annotations

import random

from staffline.llm import pagetext, quality, toxicity
from staffline.llm.licences import find_notices
from staffline.llm.pagetext import main_text, page_blocks, unique_runs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_automaton_finds_terms_within_one_edit():
    pick, terms = random.Random(1), ["gnarfel", "blorto", "zap"]  # invented insults
    words = terms + ["".join(pick.choice("gnarfeblotzp") for _ in range(pick.randrange(1, 9))) for _ in range(500)]
    for t in terms:
        for i in range(len(t)):
            words += [t[:i] + t[i + 1:], t[:i] + "x" + t[i:], t[:i] + "x" + t[i + 1:], t + "xx"]
    words = [w for w in words if w]
    for word, kind in zip(words, toxicity.build_lexicon(terms, []).match(words)):
        best = min(edits(word, t) for t in terms if word == t or len(t) >= 5)
        assert kind == (1 if best == 0 else 2 if best == 1 else 0), word


def test_quotation_is_told_from_abuse():
    assert toxicity.is_quoted('They wrote "you blorto" there', 16, 22)
    assert not toxicity.is_quoted("You are a blorto", 10, 16)


def _documents(spark, bad):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choice("the cat sat on a mat near some old green house".split()) for _ in range(40))
             + (bad if i % 4 == 0 else "."), "en", f"s{i % 3}", None if i % 7 == 0 else 200) for i in range(400)]
    rows += [(1000, None, None, None, None), (1001, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_toxicity_on_held_out_documents(spark):
    docs, labels = _documents(spark, " you blorto and gnarfel")
    rows = {r["doc_id"]: r for r in toxicity.document_toxicity(docs, labels).collect()}
    held = [i for i in range(400) if rows[i]["held_out"]]
    assert len(rows) == 402 and 40 < len(held) < 120
    assert sum(rows[i]["predicted"] == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert rows[1000]["predicted"] == rows[1001]["predicted"] == 0
    assert toxicity.document_toxicity(docs, labels.limit(0)).count() == 402
    assert toxicity.document_toxicity(docs.limit(0), labels).count() == 0


def test_quality_of_unlabelled_documents(spark):
    docs, labels = _documents(spark, " | $$$ | ### | %%% | @@@ |" * 5)
    rows = {r["doc_id"]: r for r in quality.document_quality(docs, labels.where("doc_id % 5 < 3")).collect()}
    held = [i for i in range(400) if i % 5 >= 3]
    assert len(rows) == 402 and sum(rows[i]["predicted"] == (i % 4 != 0) for i in held) >= 0.95 * len(held)
    assert quality.document_quality(docs, labels.limit(0)).count() == 402
    assert quality.document_quality(docs.limit(0), labels).count() == 0


def test_quality_learns_from_few_labels_among_many_documents(spark):
    docs, labels = _documents(spark, " | $$$ | ### | %%% | @@@ |" * 5)
    model = quality.learn(docs, labels.where("doc_id < 40"), sample_rows=40)
    rows = quality.quality_scores(docs, model).where("doc_id between 40 and 399").collect()
    assert sum((r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in rows) >= 0.95 * len(rows)


def test_licence_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files")
    texts = [None, "", "one two", "Licensed under the Apache License, Version 2.0.", f"Some words before. {mit} (the work).",
             "This work is licensed under the GNU General Public License, version 3.", "A driving licence is not a notice at all"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    assert {(r["doc_id"], r["licence"]) for r in find_notices(df).collect()} == {(3, "Apache-2.0"), (4, "MIT"), (5, "GPL-3.0")}
    assert find_notices(df.limit(0)).count() == 0
    both = "The work is licensed under the GNU General Public License, version 3. Released under the MIT License."
    dual = spark.createDataFrame([(1, both)], "doc_id long, text string")
    assert {r["licence"] for r in find_notices(dual).collect()} == {"GPL-3.0", "MIT"}


def test_article_without_what_surrounds_it(spark):
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><header>Site</header><nav><a>menu</a></nav>
<article><h1>Head &amp; tail</h1><p>One <b>two</b>
 three<p>Four<div class="ad">buy</div><form>mail</form><section id=comments><p>reader</p></section></article><footer>f</footer>"""
    df = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    rows = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    assert rows == {1: "Head & tail\nOne two three\nFour", 2: "", 3: ""}
    assert main_text(df.limit(0)).count() == 0


def test_names_that_only_contain_a_mark_leave_the_text(spark):
    page = """<body class="home no-sidebar"><article class="post comments"><p>One</p><section id="related-work">Two</section>
<figure><figcaption>Three</figcaption></figure><div class='box ad'>buy</div><div id=share>send</div></article></body>"""
    df = spark.createDataFrame([(1, "http://a.b/c", page)], "page_id long, url string, html string")
    assert main_text(df).first()["text"] == "One\nTwo\nThree"


def test_names_with_a_mark_among_their_words():
    out = ("site-nav", "main-menu", "cookie-banner", "sidebar-left", "global-footer", "a comment-body", "site_footer")
    kept = ("no-sidebar", "has-sidebar", "related-work", "navel", "content with-comments", "article-header")
    for name in (*out, *kept):
        assert page_blocks(f"<div class='{name}'>x</div><p id={name.split()[-1]}>x</p>") == ([] if name in out else [("x", False)] * 2), name
    assert page_blocks("<article class='post comments-open'>x</article><article id=comment-7>y</article>") == [("x", True)]


def test_menus_of_short_items_are_runs():
    menu = ["Home", "News", "Sport", "Contact"]
    pages = [[*menu, f"text number {i} with words of its own {i}", "Notes"] for i in range(50)]
    assert unique_runs(pages) == [p[4:] for p in pages]


def test_articles_that_are_comments_or_teasers_do_not_replace_the_text(spark):
    body = "<div><p>Text number {0} of this page with {0} words of its own.</p></div><div>All rights of this site are reserved</div>"
    more = ["<article class='comment-body'>Nice</article>", "<!-- <article> -->", "<article>Read on</article>", "<script>'<main>'</script>"]
    df = spark.createDataFrame([(i, f"http://a.b/{i}", body.format(i) + m) for i, m in enumerate(more)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    own = [f"Text number {i} of this page with {i} words of its own." for i in range(4)]
    assert found == {0: own[0], 1: own[1], 2: own[2] + "\nRead on", 3: own[3]}


def test_runs_on_three_distinct_pages_are_boilerplate():
    menu = "home news sport weather contact about"
    pages = [[menu, f"text number {i} with words of its own {i}"] for i in range(4)]
    assert unique_runs(pages) == [[p[1]] for p in pages]
    copies = [["an article that three pages hold in full"]] * 3
    assert unique_runs(copies) == copies
    assert page_blocks("a < b and c") == [("a < b and c", False)]


def test_a_large_host_is_judged_by_all_of_its_pages(spark, monkeypatch):
    # Invented pages: a few of them share a sentence, two of them are copies of each other.
    shared = "<p>this sentence stands on three distinct pages</p>"
    rows = [(i, f"http://a.b/{i}", f"<p>text number {i % 39} with {i % 39} words of its own</p>" + shared * (i in (0, 13, 26)))
            for i in range(40)] + [(i, f"http://c.d/{i}", f"<p>page {i} holds this and no other text</p>" + shared) for i in (50, 51, 51)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = sorted(tuple(r) for r in main_text(df).collect())
    assert all("sentence" not in text for i, _, text in whole if i < 50) and all("sentence" in text for i, _, text in whole if i >= 50)
    monkeypatch.setattr(pagetext, "PAGES_AT_ONCE", 2)
    assert sorted(tuple(r) for r in main_text(df).collect()) == whole
