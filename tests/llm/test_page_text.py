"""Main text of pages; all pages here are made up for the tests."""

from html.parser import HTMLParser

from picforge.llm import page_text

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script>
</head><body><header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="ad">Buy now!</div><div class="cookie-notice">We use cookies</div>{}
<aside class="sidebar">Latest</aside><form>Name <input name=x></form>
<section id="comments"><p>First reader comment, which is quite long to read.</p></section>
<footer>&copy; Site</footer></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.with_main_text(pages).collect()}


def test_article_without_furniture(spark):
    body = ("<article><h1>Fish &amp; chips</h1><p><b>One  two\n three<br><p>Four&nbsp;five</p><!-- x -->"
            "<div class=ad>Ad</div><ul><li>six<li>seven</ul></article>")
    got = texts(spark, [(1, "http://a.example/x", FRAME.format(body))])
    assert got == {1: "Fish & chips\nOne two three\nFour five\nsix\nseven"}


def test_host_votes_decide(spark):
    long_text = "A long and plain paragraph of the story. " * 5
    page = '<div class="story-{}"><p>{}</p></div><div class="box"><p>{}</p></div>'
    rows = [(i, "http://b.example/p", FRAME.format(page.format(i, long_text, "short"))) for i in range(9)]
    rows.append((9, "http://b.example/q", FRAME.format(page.format(9, "Brief.", long_text * 9))))
    got = texts(spark, rows)
    assert got[9] == "Brief." and got[0] == long_text.strip()


def test_wrappers_are_not_furniture(spark):
    story = "A long and plain paragraph of the story. " * 5
    wrappers = ['<div class="content has-sidebar">{}</div>', '<div class="no-sidebar">{}</div>',
                '<div class="overflow-hidden">{}</div>', '<div class="post with-comments">{}</div>',
                '<form action="/">{}</form>', '<div class="right-sidebar">{}</div>',
                '<main class="search">{}</main>']
    got = texts(spark, [(i, f"http://w{i}.example/", FRAME.format(w.format(f"<p>{story}</p>")))
                        for i, w in enumerate(wrappers)])
    assert got == {i: story.strip() for i in range(len(wrappers))}


def test_long_comments_are_not_the_article(spark):
    page = ('<div class="post"><p>The short story.</p></div><div class="comments-area"><p>'
            + "A reader writes much more than the author. " * 30 + "</p></div>")
    assert texts(spark, [(1, "http://d.example/", FRAME.format(page))]) == {1: "The short story."}


def test_headline_and_lead_of_a_long_body(spark):
    page = '<div class="post"><h1>Headline</h1><p>Lead</p><div class="entry"><p>{}</p></div></div>'
    bodies = ["Plain words of the body." * n for n in (1, 10, 400)]
    got = texts(spark, [(i, f"http://e{i}.example/", FRAME.format(page.format(b)))
                        for i, b in enumerate(bodies)])
    assert got == {i: f"Headline\nLead\n{b}" for i, b in enumerate(bodies)}


def test_controls_inside_an_article(spark):
    page = ("<article><p>Before the controls.</p><button>Press</button><select><option>One<option>Two"
            "</select><menu><li>Copy</menu><dialog><p>Do you agree?</p></dialog><p>After them.</p></article>")
    got = texts(spark, [(1, "http://f.example/", FRAME.format(page))])
    assert got == {1: "Before the controls.\nAfter them."}


class PlainParser(HTMLParser):
    """All text outside scripts, one entry for each paragraph or heading."""

    def __init__(self):
        super().__init__()
        self.found, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        self.skip += tag in ("script", "style", "svg")
        if tag in ("p", "h1", "h2"):
            self.found.append("")

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        self.skip -= tag in ("script", "style", "svg")

    def handle_data(self, data):
        if self.found and not self.skip:
            self.found[-1] += data


def test_no_tag_hides_the_rest_of_the_page(spark):
    pieces = ['<svg class="i"/>', '<svg viewBox="0 0 1 1"><path d="M0"/></svg>', "<title-card>Card</title-card>",
              "<script-view></script-view>", "<style-guide/>", "<svg-icon name=x></svg-icon>", "<img src=a>"]
    pages = {}
    for i in range(12):
        body = "".join(f"<p>Part {n} {pieces[(i + n) % 7]} of page {i}.</p>" for n in range(3 + i % 5))
        pages[i] = f"<article><h1>Title {i} {pieces[i % 7]}</h1>{body}</article>"
    # Over a million characters, and a drawing that is never closed.
    pages[12] = "<article>" + "".join(f"<p>Line {n} of many plain words.</p>" for n in range(40_000)) + "</article>"
    got = texts(spark, [(i, f"http://g{i}.example/", FRAME.format(p)) for i, p in pages.items()])
    for i, page in pages.items():
        plain = PlainParser()
        plain.feed(page)
        assert got[i] == "\n".join(" ".join(t.split()) for t in plain.found), i
    open_drawing = "<article><p>Before.</p><svg><path><p>After the drawing.</p></article>"
    assert texts(spark, [(1, "http://h.example/", FRAME.format(open_drawing))]) == {1: "Before.\nAfter the drawing."}


def test_odd_pages(spark):
    got = texts(spark, [(1, None, None), (2, "", ""), (3, "not a url", "plain words < 5 and > 3"),
                        (4, "http://c.example", "<div><p>cut in the mid"), (4, "http://c.example", "<!-- x"),
                        (5, "http://c.example", "<script>never closed <p>x</p>")])
    assert got[1] == got[2] == got[5] == ""
    assert got[3] == "plain words < 5 and > 3"


def test_empty_table(spark):
    assert texts(spark, []) == {}
