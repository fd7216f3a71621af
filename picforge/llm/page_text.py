"""Main text of web pages, found where most pages of the same host have it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import column, map_column, read, written

# Comments, elements whose content is not text (up to their end tag or the end
# of the page), and tags with their attributes.  A drawing may be closed by its
# own tag and ends where the page goes on with ordinary elements.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*(?<=/)>"
    r"|<svg(?=[\s>])[^>]*>.*?(?:</svg\s*>|\Z|(?=</?(?:p|div|h[1-6]|[uod]l|li|table|span|img|article|section)[\s/>]))"
    r"|<(script|style|template|noscript|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = set("html body main article section div td center".split())
BLOCKS = CONTAINERS | set("""p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr th
    caption blockquote pre figure figcaption address header footer nav aside form fieldset hr details
    summary button select menu dialog""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that an opening tag of the same kind ends.
SELF_ENDING = {"p": BLOCKS - {"button", "select"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
               "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
FURNITURE = set("nav footer aside form button select menu dialog".split())
# Class names and ids of furniture: whole names made of these words, such as
# "cookie-notice" or "main-menu", but not "has-sidebar" or "overflow-hidden".
REMARKS = "ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|comments?|replies|disqus|respond"
FURNITURE_WORDS = REMARKS + """|banner|promo(?:tion)?|nav|navbar|navigation|menu|breadcrumbs?|sidebar
    |side|footer|foot|masthead|site-?header|page-?header|cookies?|consent|notices?|alert|popup|modal
    |overlay|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related
    |recommend(?:ed|ations)?|widget|toolbar|pagination|pager|skip|copyright|legal|hidden"""
PLACES = """site|page|main|top|bottom|left|right|primary|secondary|global|area|bar|box|block|section
    |wrapper|container|inner|list|items?|links?|buttons?|icons?|form|posts?|articles?|slot|unit|[0-9]+"""


def names_of(words: str) -> re.Pattern:
    return re.compile(rf"""(?<!\S)(?:(?:{PLACES})[_-]+)*(?:{words})(?:[_-]+(?:{words}|{PLACES}))*(?!\S)""",
                      re.I | re.X)


FURNITURE_NAMES = names_of(FURNITURE_WORDS)
# These can be longer than the article they belong to.
REMARK_NAMES = names_of(REMARKS)
MAIN_NAMES = re.compile(r"article|content|post|entry|story|main|body|text", re.I)


class Block(NamedTuple):
    path: str          # containers around the block, by tag and class
    text: str
    linked: int        # characters of the text inside links
    headline: bool     # inside a heading of the first level

    @property
    def unlinked(self) -> int:
        return max(0, len(self.text) - self.linked)


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without page furniture.

    White space in a block becomes single spaces.  Tags that are missing or
    out of order end where a browser would end them.  An element that looks
    like furniture but holds most of the page's unlinked text is a wrapper
    and stays, unless its name says that it holds comments or advertisements.
    """
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, path, and the numbers of the elements around that look like furniture.
    stack: list[tuple[str, str, tuple[int, ...]]] = [("", "/page", ())]
    wrapping: list[bool] = []           # for each of these: whether it may be a wrapper
    parts: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                headline = any(tag == "h1" for tag, _, _ in stack)
                blocks.append((Block(stack[-1][1], text, linked, headline), stack[-1][2]))
            parts.clear()
        linked = 0

    at, links = 0, 0
    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        finish()
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if stack[depth][0] in CONTAINERS and name not in CONTAINERS | FURNITURE:
                    break                                       # a stray end tag inside
            continue
        while name in SELF_ENDING.get(stack[-1][0], ()):
            stack.pop()
        if name in EMPTY:
            continue
        _, path, furniture = stack[-1]
        names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])) if tag[4] else ""
        named = name not in ("html", "body", "main", "article") and FURNITURE_NAMES.search(names)
        if named or name in FURNITURE or name == "header" and "article" not in path:
            furniture += (len(wrapping),)
            wrapping.append(not REMARK_NAMES.search(names))
        if name in CONTAINERS:
            label = re.sub(r"\d+", "#", names.split()[0].lower()) if names else ""
            path += f"/{name}.{label}" if label else f"/{name}"
        stack.append((name, path, furniture))
    parts.append(html[at:])
    finish()
    held = [0] * len(wrapping)
    for block, around in blocks:
        for number in around:
            held[number] += block.unlinked
    most = sum(block.unlinked for block, _ in blocks) / 2
    return [block for block, around in blocks
            if all(wrapping[number] and held[number] > most for number in around)]


def with_surroundings(blocks: list[Block], path: str) -> str:
    """``path``, or one further out whose other text belongs to the same article.

    That is unlinked text with the headline that ``path`` lacks, or text
    directly beside the container, such as a lead.
    """
    outer = path
    while outer.count("/") > 1:
        last, outer = outer.rpartition("/")[2], outer.rpartition("/")[0]
        inside = [b for b in blocks if (b.path + "/").startswith(path + "/")]
        others = [b for b in blocks if (b.path + "/").startswith(outer + "/")
                  and not (b.path + "/").startswith(path + "/")]
        if not others:
            continue
        headline = any(b.headline for b in others) and not any(b.headline for b in inside)
        beside = all(b.path == outer for b in others)
        whole_page = outer.rpartition("/")[2].startswith(("page", "html", "body"))
        complete = whole_page or last.startswith(("article", "main"))
        if (sum(b.linked for b in others) * 2 > sum(len(b.text) for b in others)
                or not (headline and (beside or not whole_page) or beside and not complete)):
            break
        path = outer
    return path


def best_path(blocks: list[Block]) -> str | None:
    """The path whose containers most likely hold the main text.

    Text counts for its own container and a little less for each one further
    out; text in links does not count, articles count more and the page as a
    whole counts less.
    """
    scores: dict[str, float] = {}
    for block in blocks:
        value, path = max(0, len(block.text) - 2 * block.linked), block.path
        while path and value:
            scores[path] = scores.get(path, 0.0) + value
            value, path = value * 0.9, path.rpartition("/")[0]
    if not scores:
        return None

    def weighed(path: str) -> float:
        last = path.rpartition("/")[2]
        factor = (0.5 if last.startswith(("page", "html", "body")) else 3.0 if last.startswith("article")
                  else 2.0 if MAIN_NAMES.search(last) else 1.0)
        return factor * scores[path]

    return with_surroundings(blocks, max(sorted(scores), key=weighed))


def text_under(blocks: list[Block], path: str | None) -> str | None:
    """Text of all containers with ``path``, one line for each block; null if there are none."""
    if path is None:
        return None
    found = [b.text for b in blocks if b.path == path or b.path.startswith(path + "/")]
    return "\n".join(found) if found else None


def host_of(url: Column) -> Column:
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))),
                            r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url",
                   name: str = "text") -> DataFrame:
    """Add the main text of every page; the html itself is left out.

    First each page names the container path that suits it best, and the
    pages of a host vote on theirs.  Then every page is read again under its
    host's winning path, or under its own if it has nothing there.  A page
    without text, with null html for example, gives an empty text.
    """
    def vote():
        return lambda texts: [[best_path(text_blocks(t or "")) for t in texts.to_pylist()]]

    ballots = map_column(pages.select(host_of(column(url)).alias("host"), column(html).alias("html")),
                         "html", [T.StructField("path", T.StringType())], vote, drop=["html"])
    votes = ballots.where("path is not null").groupBy("host", "path").count()
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    # Written, so that the size of this table decides how it is joined.
    winners = written(votes.withColumn("place", first).where("place = 1")
                      .select(F.col("host").alias("__host"), F.col("path").alias("__path")), "paths")

    joined = pages.withColumn("__host", host_of(column(url))).join(winners, "__host", "left")
    both = joined.withColumn("__page", F.struct(column(html).alias("html"), "__path"))

    def extract():
        def text(html: str | None, path: str | None) -> str:
            blocks = text_blocks(html or "")
            return text_under(blocks, path) or text_under(blocks, best_path(blocks)) or ""

        return lambda rows: [[text(h, p) for h, p in zip(
            rows.field("html").to_pylist(), rows.field("__path").to_pylist())]]

    return map_column(both, "__page", [T.StructField(name, T.StringType())], extract,
                      drop=["__page", "__host", "__path", html])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text",
                                        F.length("text").cast("long").alias("n_chars"))
