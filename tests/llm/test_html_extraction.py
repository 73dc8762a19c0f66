import random
import re

import pytest
from pyspark.sql import functions as F

from spokewise.llm.html_blocks import read_blocks
from spokewise.llm.html_extraction import main_text_of, train_tagger
from spokewise.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(labelled_pages())


def test_blocks_decode_text_and_survive_broken_markup():
    html = ("<p class='a b'>Fish &amp; <b>chips</b>&nbsp;now<br>here<p>two</p><script>var t='</p>';</script>"
            "<!-- <p>no</p> --><ul><li>x<li><a href=\"/>\">y</a></ul></div>tail &lt;<a href=\"/cut")
    blocks = read_blocks(html)
    assert [b.text for b in blocks] == ["Fish & chips now here", "two", "x", "y", "tail <"]
    assert blocks[0].path == ("p a b",) and blocks[3].linked == 1 and blocks[4].path == ()


def test_only_hidden_elements_are_skipped():
    """Custom elements that begin like a hidden one are read, and a self-closed svg hides nothing after it."""
    html = ("<p>one</p><svg-icon name='x'></svg-icon><p>two</p><template-card><p>three</p></template-card>"
            "<p>fo<svg class='>' width=\"3\"\n/>ur<svg/></p><svg viewBox='/'><path d='M0'/><text>no</text></svg>"
            "<script>no</script ><SVG>no</SVG><p>five</p><style\n>no")
    assert [b.text for b in read_blocks(html)] == ["one", "two", "three", "four", "five"]


def test_held_out_pages(tagger):
    """Some composed pages can't be told right: a few loose words between two notices, say."""
    pages = list(labelled_pages(200, seed=5))
    right = sum(tagger.main_text(html) == "\n".join(" ".join(line.split()) for line in text.split("\n")) for html, text in pages)
    assert right >= 170


# Made-up layouts of which the tagger has seen neither the arrangement nor the names. MAIN stands for the article, LINKS,
# NOTE and TALK for menus, short notices and readers' remarks.
UNSEEN = {
    "grid": "<div class='navbar'>LINKS</div><div class='container-fluid'><div class='row'><div class='col-md-8'>MAIN</div>"
            "<div class='col-md-4'>LINKS</div></div></div><div class='copyright'>© 2031 NOTE</div>",
    "hashed names": "<div class='css-x1'>LINKS</div><div class='css-q7'><div class='css-k2'>MAIN</div></div><div class='css-z9'>LINKS</div>"
                    "<div class='css-p3'>© 2031 NOTE</div>",
    "table": "<table><tr><td>LINKS</td></tr><tr><td><div>MAIN</div></td></tr><tr><td>LINKS</td></tr></table>",
    "own header": "<header>LINKS</header><main><article class='hentry'><header>TITLE</header>BODY</article></main><footer><p>NOTE</p></footer>",
    "remarks": "<nav>LINKS</nav><article class='hentry'>MAIN</article><section id='disqus'><div class='msg'>TALK</div><div class='msg'>TALK</div></section>",
    "overlay": "<div id='gdpr'><p>NOTE</p><button>Fine</button></div><nav>LINKS</nav><article>MAIN</article><footer>NOTE</footer>",
    "unclosed select": "<form><select><option>One<option>Two</form><nav>LINKS</nav><article>MAIN</article>",
}


def unseen_pages(layout, count=30):
    rng = random.Random(layout)

    def sentences(least, most):
        return " ".join(" ".join(rng.choices("the pier boat harbour was opened on monday with great joy".split(), k=rng.randint(5, 14))).capitalize() + "."
                        for _ in range(rng.randint(least, most)))

    for _ in range(count):
        title, body = sentences(1, 1)[:-1], [sentences(2, 8) for _ in range(rng.randint(2, 9))]
        paragraphs, heading = "".join(f"<p>{text}</p>" for text in body), f"<h1>{title}</h1>"
        parts = {"MAIN": lambda: heading + paragraphs, "TITLE": lambda: heading, "BODY": lambda: paragraphs, "NOTE": lambda: sentences(1, 2),
                 "TALK": lambda: f"<p>{sentences(1, 2)}</p>",
                 "LINKS": lambda: "<ul>" + "".join(f"<li><a href='/{k}'>{rng.choice(['Home', 'News', 'Sport and games'])}</a></li>" for k in range(4)) + "</ul>"}
        html = re.sub("MAIN|TITLE|BODY|NOTE|TALK|LINKS", lambda found: parts[found[0]](), UNSEEN[layout])
        yield f"<html><head><title>{title} - Harbour Daily</title></head><body>{html}</body></html>", "\n".join([title, *body])


@pytest.mark.parametrize("layout", UNSEEN)
def test_unseen_layouts(tagger, layout):
    pages = list(unseen_pages(layout))
    assert sum(tagger.main_text(html) == text for html, text in pages) >= 0.9 * len(pages)


TEXT = "The harbour office opened its new pier on Monday after two years of work, and the first boats arrived before noon."


@pytest.mark.parametrize("before, heading, after", [
    ("", "<header><h1>New pier</h1></header>", "<footer>Contact us</footer>"),
    ("<select><option>A<option>B", "<h1>New pier</h1>", ""),
    ("<div class='gdpr-consent'><p>We use cookies to improve your visit. Accept all of them?</p></div>", "<h1>New pier</h1>", ""),
    ("", "<h1>New pier</h1>", "<div class='respond-thread'><div><p>I was there and it was great.</p></div><div><p>So was I.</p></div></div>"),
    ("", "<h1>New pier</h1>", "<div class='widget promo-box'><p>Buy two boats, get one free.</p></div>"),
    ("<div><a href='/'>Home</a></div>", "<h1>New pier</h1>", "<div>© 2024 Harbour Daily</div>"),
])
def test_short_articles_among_other_blocks(tagger, before, heading, after):
    assert tagger.main_text(f"<body>{before}<article>{heading}<p>{TEXT}</p></article>{after}</body>") == f"New pier\n{TEXT}"


def test_hidden_elements_end_with_the_element_around_them():
    html = ("<p>one <select><option>no</select>two</p><div><noscript><p>no</p></div><p>three</p><template><div>no</div></template>"
            "<form><select><optgroup><option>no</form>four<object><p>no</p><param></object><p>five<select><option>no<p>six</p><object>no")
    assert [b.text for b in read_blocks(html)] == ["one two", "three", "four", "five", "six"]


def test_odd_pages(spark, tagger):
    """Null, empty and textless pages have no text; a long article is kept whole."""
    long_text = "Many words in a row. " * 20_000
    rows = [(0, None), (1, ""), (2, "<html><nav>"), (3, f"<article><p>{long_text}</p></article>"), (4, "<article>&amp</article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("old"))
    got = {r.page_id: r.text for r in pages.withColumn("text", main_text_of(tagger, F.col("html"), spark)).collect()}
    assert got == {0: "", 1: "", 2: "", 3: long_text.strip(), 4: "&"}
