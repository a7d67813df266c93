"""Top-k search and page extraction on small made-up rows."""

import math

import numpy as np

from cityflow.llm import topk, webpages


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]  # ties
    rows += [(7, rows[5][1]), (2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [math.inf] * 8), (2004, [])]
    found = topk.search_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=5)
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found.collect())
    valid = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows[:431]]
    want = []
    for at, (i, q) in enumerate(valid):
        if i % 20 == 0:
            best = sorted((-int(q @ v), j) for other, (j, v) in enumerate(valid) if other != at)[:5]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == sorted(want)


PAGE = """<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
<article><h1>Head &amp; more</h1><p>One<br>two <b>three</b>.<p>Four&nbsp;five<div class="comments">First!</div>
<script>var t="</article>";</script></article><footer>&copy; x</footer></body>"""


def test_marked_article_is_the_text(spark):
    rows = [(0, "http://a.example/1", PAGE), (1, None, None), (2, "x", ""), (3, "x", "<p>no end"), (0, "http://a.example/1", PAGE)]
    found = webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r["page_id"]: r["text"] for r in found}
    assert len(found) == 5 and text == {0: "Head & more\n\nOne two three.\n\nFour five", 1: "", 2: "", 3: "no end"}
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_unmarked_pages_lose_what_their_neighbour_has(spark):
    rows = [(i, f"http://b.example/news/{i}", f"<div>Site name</div><div>Story {i}</div><div>Imprint {i // 9}</div>")
            for i in range(5)]
    found = webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}" for i in range(5)}


def test_copies_of_an_unmarked_page_all_lose_the_template(spark):
    story = "<div>Site name</div><div>Story</div><div>Imprint</div>"
    rows = [(i, f"http://b.example/news/{i}", story) for i in range(6)]
    rows.append((6, "http://b.example/news/6", story.replace("Story", "Other")))
    found = webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "Story" if i < 6 else "Other" for i in range(7)}


def test_marked_pages_are_compared_too(spark):
    page = ("<div>Site name</div><article><h2>News</h2><p>Story {0}</p><div class='share-buttons'>Tell friends</div>"
            "<div class='share-count'>{0} readers</div></article>")
    rows = [(i, f"http://c.example/news/{i}", page.format(i)) for i in range(4)]
    rows.append((4, "http://c.example/news/4", "<div>Site name</div><div>Story 4</div>"))  # only marked pages around it
    found = webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"News\n\nStory {i}\n\n{i} readers" if i < 4 else "Story 4" for i in range(5)}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = (list(rng.choice(list("abcd"), n)) for n in rng.integers(1, 12, 2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        shared = webpages.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == table[-1, -1] and all(a[i] in rest for i in sorted(shared))
