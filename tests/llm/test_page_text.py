"""Main text of made-up pages, malformed ones and very long ones."""

from __future__ import annotations

import time

import pytest

from joinkeep.llm.page_text import main_text, page_texts

LONG = ("The keeper of the lighthouse had written to the harbour office twice that winter, and it was only when the "
        "third letter came back that she understood who was reading them.")
MORE = ("On the morning of the storm there was nothing to do but wait for the boats, so they lit the lamp early and "
        "counted the sails that were still out.")
MENU = '<ul class="x"><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/shop">Shop</a></li></ul>'


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>Title</h1><p>{LONG}</p><p>Yes.</p></article><footer>&copy; us</footer>", f"Title {LONG} Yes."),
    (f"<body>{MENU}<div><h2>Title</h2><p>{LONG}<p>No.<p>{MORE}</div><div><a href=a>About</a> us</div>", f"Title {LONG} No. {MORE}"),
    (f"<header><b>Site</b></header><main><p>{LONG}</p><aside>{MORE}</aside><p>End</p></main>", f"{LONG} End"),
    (f"<div class='post has-sidebar'><p>{LONG}</p></div><div class='post-sidebar'><p>{MORE}</p></div>", LONG),
    (f"<article><p>{LONG}</p></article><section id=comments><article class=comment><p>{MORE}</p></article></section>", LONG),
    (f"<div class=\"cookie-notice\">{MORE}</div><p>{LONG}</p><form><p>{MORE}</p></form>", LONG),
    (f"<script>var t='</p><p>{MORE}';</script><style>p{{}}</style><p>{LONG}</p><!-- <p>{MORE}</p> -->", LONG),
    ("<article><h1>Hi</h1><p>a &lt;b&gt; &amp;amp; c&nbsp;&#228;<br>d\n\n e</article>", "Hi a <b> &amp; c ä d e"),
    ("<article><p>b<b>ol</b>d <i>words</i></p></article>", "bold words"),
    ("<nav>Menu</nav><p>Hello.</p>", "Hello."),
    ("<p title='a > b' data-x=\"<p>no</p>\">Hello.</p>", "Hello."),
    ("Hello, just text", "Hello, just text"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ("", ""), ("<nav>Menu</nav>", ""), ("<script>never closed", ""), ("<", "<"), ("<p", "<p"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a", "<a'", '<p title="', "<!-- ", "<title>", "<li>x", "<div>", "</div>", "<p>word ", "&amp", "<a href='<"])
def test_time_grows_with_length(part):
    start = time.monotonic()
    main_text(part * 100_000 + ">")
    assert time.monotonic() - start < 20


def test_pages_table(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (2, None, None, None), (None, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, page_texts(pages).collect()), key=repr)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=repr)
    assert page_texts(pages.where("false")).count() == 0
