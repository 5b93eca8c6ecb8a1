"""Main text of pages: articles built by the tests come back exactly, page furniture stays out."""

import html
import random

import pytest

from linecast.llm.page_text import extract_text, main_text

FURNITURE = [
    "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul></nav>",
    "<header><p>The Daily Example, a paper for all who like to read long lines of text at the top of a page</p></header>",
    "<aside><p>Most read today: five things that nobody told you about made-up pages, and three that they did</p></aside>",
    "<div class='cookie-notice'><p>We use cookies to make this page work. Please accept them all before you read on.</p></div>",
    "<div class='box ad'>Buy two examples and get a third one free. This offer ends on the last day of the month.</div>",
    "<form><label>Your name</label><input name='n'><button>Send</button></form>",
    "<section id='comments'><article><p>First! I have read the whole text, and I disagree with every single word of it.</p></article></section>",
    "<table><tr><td class='sidebar'>Weather: sunny in the morning, rain after noon, and wind in the night</td></tr></table>",
    "<script>var a = '<p>not text</p>';</script><style>p { margin: 0 }</style><!-- <p>nor this</p> -->",
    "<p hidden>This text is for machines only and no reader sees it, however long it gets to be.</p>",
    "<footer><p>&copy; The Daily Example. All rights reserved, including those that nobody has thought of yet.</p></footer>",
]


def prose(rng, n):
    return " ".join(rng.choice(["über", "tea & milk", "a < b", "words", "longer", "of", "the", "text", "你好"]) for _ in range(n))


def article(rng):
    blocks = [prose(rng, 4)] + [prose(rng, rng.choice([3, 30, 60])) for _ in range(rng.randint(3, 9))] + [prose(rng, 40)]
    source = "<h1>%s</h1>" % html.escape(blocks[0])
    for block in blocks[1:]:
        words = html.escape(block).split(" ")
        words[1] = "<b>" + words[1] + "</b>"
        source += "<p>" + rng.choice([" ", "\n  ", "<br>"]).join(words) + rng.choice(["", "</p>", "</p>\n"])
    return "\n".join(blocks), source


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_articles_come_back_without_furniture(container):
    rng = random.Random(container)
    for _ in range(40):
        text, source = article(rng)
        around = rng.sample(FURNITURE, rng.randint(0, len(FURNITURE)))
        cut = rng.randint(0, len(around))
        page = "<html><head><title>Title</title></head><body>%s<%s>%s</%s>%s</body></html>" % (
            "".join(around[:cut]), container, source, container, "".join(around[cut:]))
        assert main_text(page) == text


def test_ratios_leave_out_unnamed_link_lists():
    rng = random.Random(5)
    text, source = article(rng)
    links = "<div>" + "".join(f"<p><a href='/{i}'>Link {i}</a></p>" for i in range(12)) + "</div>"
    assert main_text(f"<body>{links}<div>{source}</div>{links}</body>") == text


def test_odd_pages(spark):
    deep = "<div>" * 30_000 + "deep" + "</span>" * 30_000
    pages = [(None, ""), ("", ""), ("  ", ""), ("no tags &amp; no lines", "no tags & no lines"), ("<nav>menu</nav>", ""),
             ("<p>open", "open"), ("<p>a<p>b", "a\nb"), ("<title>never closed<body><p>seen</p>", "seen"), (deep, "deep"),
             ("<p>" + "long " * 200_000 + "</p>", ("long " * 200_000).strip()), ("<p>twice</p>", "twice"), ("<p>twice</p>", "twice")]
    rows = spark.createDataFrame([(i, p, "old", None) for i, (p, _) in enumerate(pages)], "page_id long, html string, text string, row string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(rows).collect()}
    assert found == {i: (t, len(t)) for i, (_, t) in enumerate(pages)}
    assert extract_text(rows).columns == ["page_id", "html", "row", "text", "n_chars"]
    assert extract_text(rows.limit(0)).count() == 0
