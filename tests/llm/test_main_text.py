import pytest

from cityflow.llm.main_text import extract_main_text, main_text

PAGES = {
    "<html><head><title>No</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>"
    "<div class=\"ad\">Buy this.</div><article><h1>A  title</h1><p><b>Bold.<br><p>Caf&eacute; &amp; <i>tea</i>s.</p>"
    "<div class='ad box'>Buy <p>more</div><p>End.</article><footer>&copy; x</footer></body></html>":
        "A title Bold. Café & teas. End.",
    "<body><div id=sidebar>Links <div>nested</div> more</div><div><p>" + "Real text. " * 20 + "</p><p>Short.</p></div>"
    "<div class=comments><p>" + "I liked it. " * 40 + "</p></div><div>tiny</div></body>": ("Real text. " * 20 + "Short."),
    "plain &lt;text&gt; only": "plain <text> only",
    "<article>cut off in the mid": "cut off in the mid",
    "<article><p>cut &am": "cut &am",
    "<form>Name <input> <button>Go</button></form>": "",
    "<p>a</p><!-- <p>no</p> --><p>b\n\t c</p>": "a b c",
    "<article><header><h1>Site</h1>By me</header><p>One.</p><div class='market-share'>Ours grew.</div><section id=search-algorithms>"
    "Trees.</section><div class='share-buttons'>Tell all</div><p><a href=/>Linked.</a></p></article>": "One. Ours grew. Trees. Linked.",
    # Teasers are marked up as articles, the text itself isn't.
    "<ul><li><a href=/>Home</a><li><a href=/x>News of today</a></ul><h1>Head</h1><p>" + "Long text. " * 50 + "</p><div class=ad>Buy</div>"
    "<p>Short end.</p><p>" + "More text. " * 20 + "</p><div class='related-posts'>x</div><article>Teaser</article>":
        "Head " + "Long text. " * 50 + "Short end. " + ("More text. " * 20).strip(),
    "": "", None: "",
}


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_known_pages(html):
    assert main_text(html) == PAGES[html]


def test_all_rows_come_back(spark):
    pages = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate(PAGES)] * 2, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == sorted([(i, t) for i, t in enumerate(PAGES.values())] * 2)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_long_page_is_kept_whole():
    lines = [f"Line {i}" + " and more" * (i % 7) for i in range(30000)]
    assert main_text("<nav>Menu</nav><article><p>" + "</p><p>".join(lines) + "</article><footer>End</footer>") == " ".join(lines)
    assert main_text("<div>" * 5000 + "deep") == "deep"
