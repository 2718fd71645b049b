"""The main text of web pages by scoring their element tree.

Paragraphs pass points for their length and commas to the elements above them,
discounted by the share of their text that is links.  The best container is
kept, together with those of its siblings that score well or are plain text
with few links (a heading, an opening paragraph, a short section), and its
blocks are joined in page order.  Where no element is marked as the article, that
goes for divisions and for text outside of any block, too.  Parts that never hold an article (navigation,
scripts and the like) are left out wherever they stand.  So are forms and parts
named like something beside the article, unless the article itself stands in them:
some sites wrap a whole page in a form or in a "has-sidebar" element.

A missing or empty page, or one without text, gives an empty text.  Markup that
is cut off or not closed is read as far as it goes.  Each row is handled by
itself.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import table, text_or_empty

#: Elements that never hold the article.
_OUTSIDE = set("nav header footer aside button select textarea script style template noscript iframe svg math object head dialog menu".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
_PARAGRAPHS = set("p pre h1 h2 h3 h4 h5 h6 li dd dt td blockquote figcaption".split())
#: An element that starts ends an open one of these kinds, as their end tags may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = set("ul ol dl table".split())
#: Words in the class, id or role of parts beside the article.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|cookies?|consent|disqus|discussion|footer|header|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|social"
    r"|sponsored|sponsor|subscribe|toolbar|widget|complementary|contentinfo|search|login|signup)(?:$|[\s_-])", re.IGNORECASE)
#: The same for an element that by its kind is an article: only readers' comments and adverts are written as such.
_COMMENT = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply|adverts?|advertisements?|sponsored|promo)(?:$|[\s_-])", re.IGNORECASE)
#: Names of the head of an article, which holds its title.
_TITLE = re.compile(r"(?:article|blog|content|entry|news|page|post|story|title)[_-]+header\b", re.IGNORECASE)
_HEADER = re.compile(r"(?:^|(?<=[\s_-]))header(?=$|[\s_-])", re.IGNORECASE)
#: Siblings of the best container that stay even if they are short, when at most this share of their text is links.
_PLAIN = _PARAGRAPHS | {"section", "figure", "ul", "ol", "dl", "table"}
_FEW_LINKS = 0.25
_WHITE = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "parent", "parts", "points", "outside", "named")

    def __init__(self, tag: str, parent: _Element | None, outside: bool = False, named: str = ""):
        self.tag, self.parent, self.parts, self.points, self.outside, self.named = tag, parent, [], 0.0, outside, named


class _Tree(HTMLParser):
    """Builds the element tree; text and elements are kept in ``parts`` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None)
        self.open = Counter()
        self.doubtful = False

    def _close(self, tags: set[str], stop: set[str]) -> None:
        """Leave the innermost open element of one of these kinds, unless one of ``stop`` is around it."""
        if not any(self.open[tag] for tag in tags):
            return
        node, left = self.at, []
        while node.parent is not None and node.tag not in stop:
            left.append(node.tag)
            if node.tag in tags:
                self.at = node.parent
                self.open.subtract(left)
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.at.parts.append(" ")
            return
        if tag in _BLOCKS:
            self._close({"p"}, _BLOCKS - {"p"})
        if tag in _ENDS:
            self._close(_ENDS[tag], _LISTS)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        ways = None if tag in ("html", "body", "main") else _COMMENT if tag == "article" else _BESIDE
        if names and ways is _BESIDE and _HEADER.search(names):
            names = (_HEADER if self._within("article") else _TITLE).sub("", names)
        # what a form or a name leaves out is looked at again when the page is complete
        named = "form" if tag == "form" else "" if ways is None or not names or not ways.search(names) else "comment" if _COMMENT.search(names) else "beside"
        outside = (ways is not None and hidden or tag in _OUTSIDE and not (tag == "header" and self._within("article"))
            or tag in ("label", "legend") and self._within("form"))
        if outside or tag == "article":  # for good
            outside, named = outside or bool(named), ""
        node = _Element(tag, self.at, outside or bool(named), named)
        self.doubtful |= bool(named)
        self.at.parts.append(node)
        if tag not in _VOID:
            self.at = node
            self.open[tag] += 1

    def _within(self, tag: str) -> bool:
        return self.open[tag] > 0

    def handle_endtag(self, tag):
        self._close({tag}, set())

    def handle_data(self, data):
        self.at.parts.append(data)


def _length(node: _Element, links_only: bool = False) -> int:
    """Characters of text below an element, or of its links."""
    total, todo = 0, [(node, node.tag == "a")]
    while todo:
        at, linked = todo.pop()
        for part in at.parts:
            if isinstance(part, str):
                total += len(part.strip()) if linked or not links_only else 0
            elif not part.outside:
                todo.append((part, linked or part.tag == "a"))
    return total


def _readmit(root: _Element) -> None:
    """Take back forms and named parts that the article stands in."""
    order, todo = [], [root]
    while todo:
        order.append(node := todo.pop())
        todo += [part for part in node.parts if not isinstance(part, str) and (not part.outside or part.named)]
    # characters beside links: all, and those in no doubtful part; whether a main element or a first heading is below
    sizes: dict[int, tuple[int, int, bool, bool]] = {}
    lead, most = None, 0
    for node in reversed(order):
        whole = clear = 0 if node.tag == "a" else sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        main, heading = node.tag == "main", node.tag == "h1"
        for part in node.parts:
            if not isinstance(part, str) and id(part) in sizes and node.tag != "a":
                size = sizes[id(part)]
                main, heading = main or size[2], heading or size[3]
                whole += size[0] if part.named != "comment" or size[2] or size[3] else 0
                clear += 0 if part.named else size[1]
        sizes[id(node)] = whole, clear, main and whole > 0, heading
        if node.tag == "article" and whole > most:
            lead, most = node, whole
    around = set()
    while lead is not None:
        around.add(id(lead))
        lead = lead.parent
    page, clear = sizes[id(root)][:2]
    for node in order[1:]:
        if node.parent.outside:
            node.outside = True
            continue
        if not node.named:
            continue
        # "clear" grows with each part taken back, so that a small part inside it does not count as the article
        whole, own, main, heading = sizes[id(node)]
        rest = whole > page / 2 and (heading or node.named == "form" or node.named == "beside" and whole > 0.9 * page)
        if main or rest or id(node) in around and most > clear:
            node.outside = False
            clear += own


def _score(root: _Element) -> list[_Element]:
    """Pass the points of all paragraphs upwards; the elements that got any."""
    scored, order, todo = {}, [], [root]
    while todo:
        order.append(node := todo.pop())
        todo += [part for part in node.parts if not isinstance(part, str) and not part.outside]
    # below each element: characters, those in links, and commas
    sizes: dict[int, tuple[int, int, int]] = {}
    for node in reversed(order):
        below = [(len(part.strip()), 0, part.count(",")) if isinstance(part, str) else sizes[id(part)]
                 for part in node.parts if isinstance(part, str) or not part.outside]
        length, linked, commas = map(sum, zip(*below)) if below else (0, 0, 0)
        sizes[id(node)] = length, length if node.tag == "a" else linked, commas
    for node in order:
        own = "".join(part if isinstance(part, str) else "" for part in node.parts).strip()
        if not (node.tag in _PARAGRAPHS or (own and node.tag in _BLOCKS)):
            continue
        length, linked, commas = sizes[id(node)]
        if not length:
            continue
        points = (min(length / 100, 3) + commas + (length >= 25)) * (1 - linked / length)
        above, share = node.parent if node.tag in _PARAGRAPHS and node.parent else node, 1.0
        while above is not None and share > 0.2:
            above.points += points * share
            scored[id(above)] = above
            above, share = above.parent, share / 2
    return list(scored.values())


def _text(node: _Element) -> list[str]:
    """The text below an element in pieces, with a line feed at each edge of a block."""
    out, todo = [], [node]
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            out.append(at)
        elif not at.outside:
            edge = ["\n"] if at.tag in _BLOCKS else []
            todo += [*edge, *(_WHITE.sub(" ", p) if isinstance(p, str) else p for p in reversed(at.parts)), *edge]
    return out


def _is_plain(node: _Element) -> bool:
    return _length(node, links_only=True) <= _FEW_LINKS * _length(node)


def _beside(best: _Element) -> list[_Element]:
    """The best container and what belongs to it beside it, in page order."""
    good, marked = max(1.0, best.points / 5), best.tag in ("article", "main")
    kept, loose = [], _Element("p", None)
    for part in [*best.parent.parts, best]:  # once more at the end, to close the last paragraph
        if part is not best and (isinstance(part, str) or part.tag not in _BLOCKS):
            loose.parts.append(part)
            continue
        # text and inline elements between two blocks are a paragraph without its tags
        if not marked and _length(loose) and _is_plain(loose):
            kept.append(loose)
        loose = _Element("p", None)
        plain = part.tag in _PLAIN or part.tag == "div" and part.points > 0 and not marked
        if part is best or not part.outside and (part.points >= good or plain and _is_plain(part)):
            kept.append(part)
    return kept[:-1]


def main_text(html: str) -> str:
    """The article of one page, one line for each block."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    if tree.doubtful:
        _readmit(tree.root)
    scored = _score(tree.root)
    if not scored:
        return ""
    best = max(scored, key=lambda node: (node.tag in ("article", "main"), node.points))
    kept = [best] if best.parent is None else _beside(best)
    lines = "".join(piece for node in kept for piece in ["\n", *_text(node), "\n"]).split("\n")
    return "\n".join(line for line in (_WHITE.sub(" ", x).strip() for x in lines) if line)


def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars."""
    return (pages.select("page_id", "url", F.arrow_udf(_main_text, "string")(text_or_empty("html")).alias("text"))
        .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(table(spark, folder, "pages"))
