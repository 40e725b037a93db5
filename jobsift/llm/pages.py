"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of the page. Lines that a reader would not count as the article
(menus, page headers and footers, sidebars, notices, adverts, forms, comments) are left out; every other line
weighs its text outside links. Summed over a sliding window of lines, these weights surge where the article starts
and dive where it ends; the text between is kept. An article or main element only changes the weights: of several, the
one whose lines weigh most counts in full, links included, and the others (teasers of further articles) nothing. A form
or an element with a telling class may also be wrapped around the whole page: if there is no article outside such
elements, it is looked for inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.tables import read_table

# Lines summed at a time, and the characters a window must reach for an article to be there. On a page that has
# less text than that everywhere, half of its densest window is enough.
WINDOW = 3
SURGE = 80

#: Elements whose content is never text for readers.
UNREAD = {"script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "head", "textarea"}
#: Elements that hold something other than the article.
ASIDE = {"nav", "footer", "aside", "dialog", "menu", "button", "select", "fieldset"}
#: Elements that hold the article where a page has them.
MAIN = {"article", "main"}
MAIN_ONLY = -1
#: Open elements that end where one of these begins, as their end tags may be left out.
ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
            "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
#: Elements that run inside a line; all others begin and end a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Roles, and words in an element's class or id, that mark something other than the article.
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog",
               "menu", "menubar"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|commentlist|consent|"
    r"cookies?|disqus|footer|gdpr|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|pagination|pager|"
    r"popup|promos?|related|replies|respond|share|sharing|sidebar|social|sponsor(?:ed|s)?|subscribe|toolbar|widgets?)"
    r"(?:$|[\s_-])", re.I)
#: Classes that tell how a page is laid out: has-sidebar, content-sidebar-wrap.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|with|no|without)[_-]\S+|\S*sidebar[_-](?:wrap|wrapper|layout)\S*)", re.I)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""",
                 re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACE = re.compile(r"\s+")


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """True for an element that is never part of the article, nor holds it."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in MAIN or name in ("html", "body") or not attributes:
        return False
    return any(key.lower() == "hidden" or key.lower() == "role" and "".join(values).lower() in ASIDE_ROLES
               for key, *values in ATTRIBUTE.findall(attributes))


def seems_aside(name: str, attributes: str) -> bool:
    """True for an element whose class or id speaks against the article, though it may be wrapped around it."""
    if name in MAIN or name in ("html", "body") or not attributes:
        return False
    found = [(key.lower(), "".join(values)) for key, *values in ATTRIBUTE.findall(attributes)]
    return any(key == "role" and value.lower() == "form" or key in ("class", "id") and ASIDE_WORDS.search(value)
               and ASIDE_WORDS.search(LAYOUT.sub("", value)) for key, value in found)


def page_lines(html: str) -> list[tuple[str, int, int, int]]:
    """Strip markup into (text, weight, article, doubts), one for each line with text.

    Article is the number of the article element around the line, MAIN_ONLY in a main element outside of those, else 0.

    The weight is the length outside links. Lines that are not part of any article are left out. Doubts are the forms
    and the elements with a telling class around the line; a main element ends those around it, an article the forms.
    """
    lines: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    open_blocks: list[tuple[str, bool, int, int, int]] = []
    depth: Counter[str] = Counter()
    aside = False
    article = articles = links = linked = at = forms = telling = 0

    def end_line() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text and not aside:
            lines.append((text, max(0, len(text) - linked), article, forms + telling))
        parts.clear()
        linked = 0

    while True:
        tag = TAG.search(html, at)
        if tag is None or tag.start() > at:
            text = html[at: tag.start() if tag else len(html)]
            parts.append(text)
            if links:
                linked += len(text)
        if tag is None:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in UNREAD and not closes:
            if name == "svg" and tag[3].endswith("/"):
                continue
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            # An element that never closes hides the rest, but a head ends where the body begins.
            body = html.lower().find("<body", at) if name == "head" and not end else -1
            at = end.end() if end else body if body >= 0 else len(html)
        elif name == "a":
            links = 0 if closes else 1
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_line()
            if name in VOID or tag[3].endswith("/") and name not in MAIN:
                continue
            if not closes:
                ended = ENDED_BY.get(name, {"p"})
                while open_blocks and open_blocks[-1][0] in ended:
                    opened, aside, article, forms, telling = open_blocks.pop()
                    depth[opened] -= 1
                open_blocks.append((name, aside, article, forms, telling))
                depth[name] += 1
                aside = aside or is_aside(name, tag[3], bool(article))
                if name in MAIN and not article:
                    forms, telling = 0, 0 if name == "main" else telling
                forms += name == "form"
                telling += seems_aside(name, tag[3])
                if name == "article" and article <= 0 and not aside:
                    articles += 1
                    article = articles
                elif name == "main" and not article and not aside:
                    article = MAIN_ONLY
            elif depth[name]:
                opened = ""
                while opened != name:
                    opened, aside, article, forms, telling = open_blocks.pop()
                    depth[opened] -= 1
            links = 0
    end_line()
    return lines


def dense_runs(lines: list[tuple[str, int]], enough: float) -> list[str]:
    """Texts of the (text, weight) lines from the foot of each surge to its dive, where a window weighs ``enough``."""
    weights = [weight for _, weight in lines]
    windows = [sum(weights[i: i + WINDOW]) for i in range(len(weights))]
    enough = min(enough, max(windows, default=0) / 2)
    kept: list[str] = []
    at = 0
    while at < len(lines):
        if not weights[at]:
            at += 1
            continue
        # Until a whole window of lines weighs nothing.
        end = at
        while end < len(lines) and windows[end]:
            end += 1
        if max(windows[at:end]) >= enough:
            kept += [text for text, _ in lines[at:end]]
        at = end
    return kept


def weigh_articles(lines: list[tuple[str, int, int, int]]) -> list[tuple[str, int]]:
    """(text, weight) of the lines, by the article that they stand in.

    The heaviest article counts in full. Other articles count nothing, and lines behind it must surge by themselves.
    """
    totals: Counter[int] = Counter()
    for text, weight, article, _ in lines:
        totals[article] += 2 * weight + 1 if article else weight
    own = max(totals, key=lambda article: (totals[article], -article), default=0)
    if not own:
        return [line[:2] for line in lines]
    last = max(i for i, line in enumerate(lines) if line[2] == own)
    out = []
    for i, (text, weight, article, _) in enumerate(lines):
        if article == own:
            out.append((text, len(text)))
        elif article <= 0:
            out.append((text, weight))
        else:
            out.append((text, 0))
        if i == last:
            out += [("", 0)] * WINDOW
    return out


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by line feeds; empty if there is none."""
    lines = page_lines(html or "")
    for doubts in sorted({line[3] for line in lines}):
        own = [line for line in lines if line[3] <= doubts]
        weighed = weigh_articles(own)
        if any(line[2] for line in own) or any(
                sum(weight for _, weight in weighed[i: i + WINDOW]) >= SURGE for i in range(len(weighed))):
            return "\n".join(dense_runs(weighed, SURGE))
    return "\n".join(dense_runs([line[:2] for line in lines if not line[3]], SURGE))


def extract_main_text(html: Column) -> Column:
    """Main text of a column of pages, from the whole page; null counts as empty."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, sf_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
