from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from affinity.llm.extraction import WORDS, main_texts, page_blocks, shared_runs

SCHEMA = "page_id long, url string, html string, text string, host string, n int"

ARTICLE = """<!DOCTYPE html><?xml odd?><html lang="en"><head><title>Name</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body class="with-sidebar"><header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>old</p> --><div class="ad box">Buy <b>now</b></div>
<article class="no-comments"><header><h1>A &amp;  title</h1></header><p title="a > b">One<br>two &eacute;&#x21;<p>Thr<b>ee</b> <script>if (a < b) x()</script>four 3 < 5
<div class="cookie-notice"><p>We use cookies</div><table><tr><td>left<td>right</table><aside>See also</aside><form>Name <input name=q></form>
<section id="comments"><article><p>First!</p></article></section></article><footer>&copy; 2020</footer>"""


def test_declared_article():
    assert page_blocks(ARTICLE) == (True, ["A & title", "One two é!", "Three four 3 < 5", "left", "right"])


@pytest.mark.parametrize("html, blocks", [
    ("", []), ("just text", ["just text"]), ("<p>a<p>b", ["a", "b"]), ("a<!-- b", ["a"]), ("a<script>b", ["a"]), ("a <b", ["a"]), ("<p>x</p></div></p>y", ["x", "y"]),
    ("<div hidden>a</div>b", ["b"]), ("<main>a<nav>b</nav></main>c", ["a"]), ("<p>&nbsp;a&nbsp;b </p><p> \n </p>", ["a b"]), ("<P CLASS=ad>a</P><DIV ROLE='main'>b</DIV>", ["b"]),
    ("<![CDATA[x]]>a</ b>c<>", ["ac<>"]),
])
def test_odd_markup(html, blocks):
    assert page_blocks(html)[1] == blocks


def test_long_pages_take_linear_time():
    assert len(page_blocks("<p>a <b x='1'>" * 200_000)[1]) == 200_000
    assert page_blocks("<a b=\"" * 100_000)[1] == []


def test_shared_runs_equal_every_pair_of_starts():
    r = random.Random(2)
    pages = [[(1000 + k, 1 + k % 3 * 2) for k in r.choices(range(6), k=r.randrange(9))] for _ in range(60)]
    run, page, at, length = shared_runs(*(np.array([b[i] for p in pages for b in p], d) for i, d in ((0, np.uint64), (1, np.int32))), np.array(list(map(len, pages))))
    got = {}
    for key, p, a, n in zip(run.tolist(), page.tolist(), at.tolist(), length.tolist()):
        got[p, a] = key, n
    want = {}
    for p, blocks in enumerate(pages):
        framed = [("start", WORDS - 1), *blocks, ("end", WORDS - 1)]
        for a in range(len(framed)):
            for n in range(1, len(framed) - a + 1):
                if sum(w for _, w in framed[a : a + n]) >= WORDS:
                    want[p, a - 1] = tuple(k for k, _ in framed[a : a + n]), n
                    break
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert len({v[0] for v in got.values()}) == len({v[0] for v in want.values()}) == len({(got[k][0], want[k][0]) for k in want})


def page(i: int, body: str) -> tuple:
    return i, f"https://old.example.org/{i}", body, "x", "y", 1


def test_boilerplate_of_a_host_without_declared_articles(spark):
    """Pages made up for the test: what all share goes, copies of a page stay."""
    r = random.Random(1)
    text = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(12))
    bodies = [[text() for _ in range(3)] for _ in range(8)]
    notice = "This site keeps small files on your computer to work better."
    html = lambda b: f"<div>Start</div><div>All news</div><p>{b[0]}</p><p>{notice}</p><p>{b[1]}</p><p>{b[2]}</p><div>Imprint</div>"
    rows = [page(i, html(b)) for i, b in enumerate(bodies)] + [page(100 + i, html(bodies[0])) for i in range(5)]
    rows += [(200, "https://other.example.org/", html(bodies[0]), None, None, None), (201, None, None, None, None, None), (201, None, None, None, None, None)]
    got = sorted((row["page_id"], row["text"]) for row in main_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect())
    want = [(i, "\n".join(b)) for i, b in enumerate(bodies)] + [(100 + i, "\n".join(bodies[0])) for i in range(5)]
    alone = "\n".join(["Start", "All news", bodies[0][0], notice, *bodies[0][1:], "Imprint"])
    assert got == sorted(want + [(200, alone), (201, ""), (201, "")])


def test_articles_keep_copied_passages_but_not_what_most_pages_hold(spark):
    passage, notice = "A passage that three of the articles took from each other word by word.", "Read more in our printed paper, which comes out every week."
    numbers = itertools.count()
    body = lambda i: f"<article><p>{' '.join(f'w{next(numbers)}' for _ in range(9))}</p>{f'<p>{passage}</p>' * (i < 8)}<p>{notice}</p><p>end {i}</p></article>"
    rows = [page(i, body(i)) for i in range(20)]
    got = {row["page_id"]: row["text"].split("\n") for row in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all((passage in got[i]) == (i < 8) and notice not in got[i] and len(got[i]) == 2 + (i < 8) for i in range(20))


def test_no_rows(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
