"""Main text of pages, and exact marginals.  All pages are made up for the test."""

from itertools import product
from math import exp, isclose, log

import pytest

from panelforge.llm import main_text as mt

STORY = "It was a long day at the harbour, and the boats came home late. "
PAGE = ("<!DOCTYPE html><html><head><title>T {k}</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>Start</a></li>"
        "<li><a href='/b'>News</a></li></ul></nav><div class=ad>Buy now</div><article><h1>Title {k}</h1><p><b>One &amp; two{k}.<br><p>{s}</p></article>"
        "<footer>&copy; site</footer></body></html>")


@pytest.fixture(scope="module")
def model():
    trees = [mt.parse(PAGE.format(k=k, s=STORY * (1 + k % 9))) for k in range(60)]
    return mt.learn((t, mt.marked_up(t)) for t in trees)


def test_marginals_equal_a_sum_over_all_states(model):
    tree = mt.parse("<body><div class=content>Some text here.<p>More text.</p></div><div class='comments x'><p>Nice</p></div></body>")
    n = len(tree.parent)
    own = [sum(model.weights.get(f, 0) for f in fs) for fs in mt.features(tree)]
    apart, within = mt.aside(tree)
    mass = [[0.0, 0.0] for _ in range(n)]
    for states in product((0, 1), repeat=n):
        p = exp(sum((own[k] + mt.ASIDE_WEIGHT * within[k]) * states[k] for k in range(n)))
        for k in range(1, n):
            p *= (mt.FREE_EDGE if apart[k] else model.edges[tree.tag[k] == "#text"])[states[tree.parent[k]]][states[k]]
        for k in range(n):
            mass[k][states[k]] += p
    assert all(isclose(o, log(b / a), rel_tol=1e-9) for o, (a, b) in zip(model.marginals(tree), mass))


def test_article_only(model):
    assert model.text(PAGE.format(k="x", s=STORY)) == f"Title x\nOne & twox.\n{STORY.strip()}"
    rest = (f"<div id='comments'><p>{STORY * 3}</p></div><aside><p>{STORY * 3}</p></aside><form><p>{STORY}</p></form>"
            f"<div class='cookie-notice'>{STORY}</div>")
    for open_, close in (("<article>", "</article>"), ("<div class='content'>", "</div>")):
        page = f"<body><header><a href='/'>Site</a></header>{open_}<p>{STORY}\n  &eacute;</p><p>{STORY}</p>{rest}{close}</body>"
        assert model.text(page) == f"{STORY}é\n{STORY.strip()}"


def test_quotes_in_plain_attributes_and_names_like_share(model):
    page = f"<body><article><p title=it's>It isn't lost. {STORY}</p><p class=share-price data-x = 'a>b'>{STORY}</p><div class='share-bar'>{STORY}</div></article></body>"
    assert model.text(page) == f"It isn't lost. {STORY.strip()}\n{STORY.strip()}"


def test_broken_pages(model):
    for page in (None, "", "<", "<p", "<!--", "<script>x", "</div></p>", "<a href='x", "&am"):
        assert isinstance(model.text(page), str)
    cut = PAGE.format(k=1, s=STORY * 4)
    assert model.text(cut[: cut.index("</article>") - 9]).startswith("Title 1\nOne & two1.\nIt was")


def test_columns(spark, model):
    pages = spark.createDataFrame([(1, PAGE.format(k=1, s=STORY)), (2, None), (2, None)], "page_id long, html string")
    got = [(r.page_id, r.text[:7]) for r in pages.select("page_id", mt.main_text(model).alias("text")).collect()]
    assert sorted(got) == [(1, "Title 1"), (2, ""), (2, "")]
    assert pages.limit(0).select(mt.main_text(mt.fit(pages.limit(0)))).count() == 0
