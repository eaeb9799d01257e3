"""Main text extraction on held-out layouts, a written page and odd rows. All pages are made up for the tests."""

from skillscope.llm.main_text import extract_main_text, main_text, trained_field, training_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<div class="cookie-notice"><p>We use cookies to make this site work for you.</p></div>
<nav><a href="/">Home</a></nav><div class="ad">Buy a boat today.</div>
<article><h1>Bridges &amp; rivers</h1><p>A  bridge
crosses <b>the</b> river.<br>It is old<script>var t="</p>";</script>.</p><p>Second paragraph, with more words in it.
<aside><p>Read also: boats of the north and of the south.</p></aside></article>
<section class="comments"><p>I liked this article very much, thank you.</p></section>
<form><p>Subscribe to our letter</p><input></form><footer>&copy; 2020 Site</footer>"""


def test_written_page():
    text = "Bridges & rivers\nA bridge crosses the river. It is old.\nSecond paragraph, with more words in it."
    assert main_text(PAGE, trained_field()) == text


def test_held_out_layouts():
    pages = training_pages(200, seed=99)
    right = sum(main_text(html, trained_field()) == text for html, text in pages)
    assert right >= 0.85 * len(pages), right


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "<div" * 5000 + ">" * 9, "x"), (4, PAGE, "x"), (5, "<p>" + "long words " * 50_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = sorted((r.page_id, r.main_text) for r in extract_main_text(df).collect())
    assert got[:3] == [(1, ""), (1, ""), (2, "")] and got[4][1].startswith("Bridges") and len(got) == 6
    assert extract_main_text(df.limit(0)).count() == 0
