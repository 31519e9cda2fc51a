"""Extraction from made-up pages of known content, and the cut against all labellings."""

import html
import itertools
import random
import re

from sparkvault.llm.html_text import extract_text, main_text, minimum_cut

STORY = ["A river rises", "The river rose for the third day, and the lower town was cut off from the road.", "Nobody was hurt.",
         "Boats brought bread & water to the people who had stayed in their houses by the old mill.", "It fell on Sunday."]
P = "".join(f"<p>{html.escape(x)}</p>" for x in STORY[1:])


def test_pages_of_known_content():
    clutter = {
        "menu": '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>',
        "header": '<header><h2>The Daily Paper, printed each day since the year the old bridge was built</h2></header>',
        "notice": '<div class="cookie-notice"><p>We use cookies to make this site work for you, and for others as well.</p></div>',
        "advert": '<div class="ad">Buy our very good boots now, they are dry in every weather and never wear out.</div>',
        "form": "<form><label>Your mail address for our weekly letter about the town</label><input><button>Go</button></form>",
        "hidden": '<div style="display: none">A text that no reader of this page is ever able to see at all.</div>',
        "code": "<script>var x = '<p>no</p>';</script><style>p{}</style><!-- <p>old text</p> --><noscript>Turn it on</noscript>",
    }
    after = {
        "aside": "<aside><p>Also read: how the mill was built, and who has lived in it since then.</p></aside>",
        "comments": '<section id="comments"><p>I saw this myself from my own window, it was a terrible sight to see.</p></section>',
        "footer": "<footer>&copy; The Daily Paper</footer>",
    }
    for body in (f"<article><h1>{STORY[0]}</h1>{P}</article>", f'<div class="post"><h1>{STORY[0]}</h1><div>{P}</div></div>', f"<main><h1>{STORY[0]}</h1>{P}"):
        page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(clutter.values())}{body}{''.join(after.values())}"
        assert main_text(page) == "\n\n".join(STORY), page
    inside = f"<article><h1>{STORY[0]}</h1>{P[:P.index('<p>N')]}{clutter['advert']}{P[P.index('<p>N'):]}{after['comments']}</article>"
    assert main_text(inside) == "\n\n".join(STORY)


def test_open_tags_references_and_blanks():
    page = "<article><h1>One&nbsp;&amp</h1><p><b>two\n  <i>th</i>ree<br>four<p>a &lt; b &#233;\t<a href='>'>c</a></p><p>  </p><td>d"
    assert main_text(page) == "One &\n\ntwo three four\n\na < b é c\n\nd"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<article>" + "<div>" * 3000 + "deep " * 20) == ("deep " * 20).strip()


def test_names_of_wrappers_and_sections():
    text = "\n\n".join(STORY)
    side = '<div class="sidebar"><p>The ten most read stories of this week.</p></div>'
    for name in ("content-sidebar-wrap", "has-sidebar", "sidebar-layout", "page with-comments"):
        for tag in ("article", "main", 'div role="main"'):
            page = f'<body><div class="{name}"><{tag}><h1>{STORY[0]}</h1>{P}</{tag.split()[0]}></div>{side}</body>'
            assert main_text(page) == text, page
    for name in ("content-sidebar-wrap", "has-sidebar"):
        assert main_text(f'<div class="{name}"><div class="post"><h1>{STORY[0]}</h1>{P}</div>{side}</div>') == text
    for start in ('<section id="discussion"><h2>', '<section><h2 id="related-work">', '<section id="search"><h2 id="comments">'):
        assert main_text(f"<article>{start}{STORY[0]}</h2>{P}</section></article>") == text, start
    long = "The water kept rising through the night and nobody slept. " * 15
    assert main_text(f'<div class="sidebar-right"><p>{long}</p></div>') == long.strip()
    assert main_text(f'<div class="sidebar-right"><p>{long[:100]}</p></div>') == ""


def test_attribute_values_are_not_names():
    for start, text in {
        '<p>Read <a href="/the-hidden-cost">of the cost</a> of it': "Read of the cost of it",
        '<p title="a hidden door">Behind the door': "Behind the door",
        '<p data-hidden="false">Still in sight': "Still in sight",
        "<p><a href=/find?x=1&id=search>A link</a> begins this": "A link begins this",
        '<p><a href="/find?id=search&class=ad">A link</a> begins this': "A link begins this",
    }.items():
        assert main_text(f"<article>{start}, and more words follow here.</p></article>") == f"{text}, and more words follow here."
    for attribute in ("hidden", 'HIDDEN=""', "title='x'hidden", 'aria-hidden="true"', "style='color: red; display:none'"):
        assert main_text(f"<article><p {attribute}>Never seen by any reader.</p><p>Seen.</p></article>") == "Seen."


def test_delivered_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        parts = [html.unescape(re.sub("<[^>]*>", "", x)).split() for x in re.split("<p>|<h1>|</h1>|</p>", article)]
        assert r.text == "\n\n".join(" ".join(p) for p in parts if p)
        assert r.n_chars == len(r.text)


def test_cut_is_the_cheapest_labelling():
    rnd = random.Random(1)
    for _ in range(100):
        n = rnd.randrange(1, 8)
        odds = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rnd.uniform(0, 2)) for i in range(n) for j in range(i) if rnd.random() < 0.6]
        cost = lambda keep: sum(abs(x) for x, k in zip(odds, keep) if (x > 0) != k) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(cost(keep) for keep in itertools.product([False, True], repeat=n))
        assert abs(cost(minimum_cut(odds, edges)) - best) < 1e-6


def test_odd_tables(spark):
    schema = "page_id bigint, url string, html string, text string"
    pages = spark.createDataFrame([(None, None, None, "x"), (1, "u", "<p>" + "word " * 30, "y"), (1, "u", "", None)], schema)
    assert sorted(r.n_chars for r in extract_text(pages).collect()) == [0, 0, 149]
    assert extract_text(pages.limit(0)).count() == 0


def test_formulas_and_drawn_text_are_part_of_an_article():
    page = "<article><p>The area is <math><mn>2</mn><mi>r</mi></math> times two, as all who measured it have found.</p></article>"
    assert main_text(page) == "The area is 2r times two, as all who measured it have found."
