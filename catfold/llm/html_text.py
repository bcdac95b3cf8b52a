"""Main text of web pages by scoring the element tree.

Every text block is worth points for its length and its commas. It passes them to the elements
around it: all to the nearest container, half to the next, and ever less further out. An
element's points are discounted by the share of its text that is in links. The container with
the most points is the article; siblings with enough points of their own belong to it, and on
pages that don't mark up their article, so does all running text next to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.sources.tables import table_path

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe noframes xmp template".split())
#: Elements that never hold the article's text.
DROPPED = frozenset("nav footer aside script style head title noscript iframe template textarea "
                    "select button object svg canvas audio video dialog menu".split())
#: Elements that end the block of text in front of them and begin a new one.
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt "
                  "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav "
                  "ol option p pre search section summary table tbody td tfoot th thead title tr ul".split())
#: A start tag that closes an open element of these kinds, if nothing from the second set is between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}),
          "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "tr": ({"tr"}, {"table"})}
#: Names that mark an element as something beside the article, as whole words of class or id,
#: unless it turns out to be a wrapper around the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adslot|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|"
    r"reactions?|related|replies|respond|responses?|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])", re.I)
#: Of these, names of what may well be longer than the article.
LENGTHY = re.compile(r"comment|disqus|reaction|replies|respon|cookie|consent|gdpr", re.I)
#: Share of the page's running text that makes an element a wrapper, and the same for lengthy ones.
WRAPPER_SHARE, LENGTHY_SHARE = 0.5, 0.9
ARTICLE = frozenset(("article", "main"))
#: Text is running text with this many characters and at most this share in links, or without
#: links if it has a whole sentence.
PROSE_CHARS, PROSE_LINKS = 80, 0.25
SENTENCE = re.compile(r"[.!?…][\"'”’»)]*(?:\s|$)|[。！？]")
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)
SPACES = re.compile(r"\s+")
#: Start tags that close others, by kind, and all tags that open or end the reach of one.
KINDS = CLOSES | {"": ({"p"}, {"td", "th", "table", "button", "object"})}
CHANGES = frozenset(tag for kinds, fence in KINDS.values() for tag in kinds | fence)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: What each further container gets of a block's points, and the share of the best score that
#: makes a sibling part of the article.
SHARES = (1.0, 0.5, 0.2, 0.1)
SIBLING_SHARE = 0.2


class _Element:
    __slots__ = ("tag", "parent", "dropped", "linked", "quoted", "in_article", "closable", "box", "points", "chars", "link_chars",
                 "sentence", "gate", "article", "share", "kept", "holds", "told", "prose", "quotes", "inside")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, share: float = 0.0):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.linked = tag == "a" or parent is not None and parent.linked
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        self.box = self if tag in BLOCK or parent is None else parent.box  # the container of its text
        self.points, self.chars, self.link_chars, self.sentence, self.inside = 0.0, 0, 0, False, False
        # Per kind of start tag, the open element that it would close; shared until it changes.
        self.closable = {} if parent is None else parent.closable
        if tag in CHANGES:
            self.closable = {kind: self if tag in kinds else None if tag in fence else self.closable.get(kind)
                             for kind, (kinds, fence) in KINDS.items()}
        # The nearest element around this one that may be beside the article, or else the page,
        # and the nearest article or main element inside of that.
        self.gate = self if share or parent is None else parent.gate
        self.article = self if tag in ARTICLE and not share else None if self.gate is self else parent.article
        self.quoted = tag == "blockquote" or self.gate is not self and parent.quoted
        if self.gate is self:
            self.share, self.kept, self.holds, self.told = share, parent is None, set(), False
            self.prose, self.quotes = 0, 0
        if tag in ARTICLE and not dropped:
            if self.gate is self and parent is not None:
                self.holds.add(tag if tag == "main" else "")
                parent.gate.holds.add(tag)
            else:
                self.gate.holds.add(tag)

    def ancestors(self):
        node = self
        while node is not None:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def _never_text(tag: str, attributes: str, parent: _Element) -> bool:
    if tag in DROPPED or tag == "header" and not parent.in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in NAMED.findall(attributes):
        value = value.strip("\"'")
        name = name.lower()
        if name == "role" and value.lower() in ("navigation", "banner", "complementary", "contentinfo") \
                or name == "aria-hidden" and value.lower() == "true":
            return True
    return False


def _beside(tag: str, attributes: str) -> float:
    """0, or for an element that looks like something beside the article, the share of the
    page's running text that it must hold to be a wrapper instead."""
    if attributes and tag not in ("html", "body"):
        for name, value in NAMED.findall(attributes):
            if name.lower() in ("class", "id") and BESIDE.search(value := value.strip("\"'")) \
                    and (tag not in ARTICLE or "comment" in value.lower()):
                return LENGTHY_SHARE if tag not in ARTICLE and LENGTHY.search(value) else WRAPPER_SHARE
    return WRAPPER_SHARE if tag == "form" else 0.0


def _is_prose(chars: int, linked: int, sentence: bool) -> bool:
    return chars >= PROSE_CHARS and linked <= PROSE_LINKS * chars or sentence and not linked


def _open_wrappers(gates: list[_Element], blocks: list[list[tuple[_Element, str]]]) -> None:
    """Keeps those elements that are wrappers around the article, outer ones first; what is
    inside them is judged by itself. Quotations embedded in an article stay, too."""
    total = 0
    for pieces in blocks:
        node, text = pieces[0][0], SPACES.sub(" ", "".join(t for _, t in pieces)).strip()
        if text and node.article is not None:
            node.gate.told = True
        if _is_prose(len(text), sum(len(t) for n, t in pieces if n.linked), SENTENCE.search(text) is not None):
            total += len(text)
            node.gate.prose += len(text)
            node.gate.quotes += len(text) if node.quoted else 0
    own = [gate.prose for gate in gates]
    for gate in reversed(gates):
        gate.parent.gate.prose += gate.prose
        gate.parent.gate.holds |= gate.holds - {""}
    for gate, prose in zip(gates, own):
        outer = gate.parent.gate
        if not outer.kept:
            continue
        if "main" in gate.holds or "article" in gate.holds and not outer.told:
            gate.kept = True
        elif gate.parent.article is not None and gate.share < LENGTHY_SHARE and gate.quotes > prose / 2:
            gate.kept = True
        elif "article" in gate.holds or not outer.told or gate.parent.article is not None:
            gate.kept = gate.prose > gate.share * total


def _text_blocks(page: str) -> list[tuple[_Element, str, bool]]:
    """The page's blocks of text outside dropped elements, each with the container it stands in
    and whether it is running text. The time grows with the page's length only: what elements
    inherit is set as they open, and what they add up is passed on once."""
    root = _Element("#page", None)
    elements, open_tags = [root], Counter()
    node, found, at, size = root, [], 0, len(page)
    pieces: list[tuple[_Element, str]] = []
    blocks: list[list[tuple[_Element, str]]] = []
    gates: list[_Element] = []

    def end_block() -> None:
        if pieces:
            blocks.append(pieces.copy())
            pieces.clear()

    def take(a: int, b: int) -> None:
        if b > a and not node.dropped:
            pieces.append((node, html.unescape(page[a:b])))

    while at < size:
        m = TAG.search(page, at)
        if m is None:
            take(at, size)
            break
        take(at, m.start())
        at = m.end()
        closing, tag, attributes = m.group(1, 2, 3) if m[2] else m.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append((node, " ")) if not node.dropped else None
            continue
        if tag in BLOCK:
            end_block()
        if closing:
            if open_tags[tag]:
                closed = None
                while closed != tag:
                    closed, node = node.tag, node.parent
                    open_tags[closed] -= 1
            continue
        if tag in VOID:
            continue
        ended = node.closable.get(tag if tag in CLOSES else "") if tag in CLOSES or tag in BLOCK else None
        while ended is not None:
            open_tags[node.tag] -= 1
            ended, node = None if node is ended else ended, node.parent
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = size if end is None else page.find(">", end.end() - 1) + 1 or size
            continue
        if not attributes.endswith("/") or tag in BLOCK:
            dropped = node.dropped or _never_text(tag, attributes, node)
            node = _Element(tag, node, dropped, 0.0 if dropped else _beside(tag, attributes))
            elements.append(node)
            open_tags[tag] += 1
            if node.gate is node:
                gates.append(node)
    end_block()
    if gates:
        _open_wrappers(gates, blocks)
    for block in blocks:
        block = [(n, t) for n, t in block if n.gate.kept]
        text = SPACES.sub(" ", "".join(t for _, t in block)).strip()
        if text:
            box = block[0][0].box
            linked = sum(len(t) for n, t in block if n.linked)
            sentence = SENTENCE.search(text) is not None
            box.sentence |= sentence
            box.chars += len(text)
            box.link_chars += min(linked, len(text))
            found.append((box, text, _is_prose(len(text), linked, sentence)))
    for node in reversed(elements[1:]):
        node.parent.sentence |= node.sentence
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
    return found


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space made single.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out, but not wrappers around the article that are named like them. A page without text, or null, gives an empty string.
    """
    found = _text_blocks(page or "")
    if not found:
        return ""
    for box, text, _ in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        outer = box if box.tag not in ("p", "pre", "li", *HEADINGS) else box.parent
        for share in SHARES:
            if outer is None:
                break
            outer.points += points * share
            outer = outer.parent
    seen: dict[int, _Element] = {}
    for box, _, _ in found:
        for n in box.ancestors():
            if id(n) in seen:
                break  # with all around it
            seen[id(n)] = n
    best = max(seen.values(), key=_Element.score, default=None)
    if best is None or best.score() <= 0:
        return ""
    best = next((n for n in best.ancestors() if n.tag in ARTICLE), best)
    least = SIBLING_SHARE * best.score()
    kept = {id(n) for n in seen.values()
            if n is best or n.parent is best.parent and n.parent is not None and n.score() >= max(least, 2)}
    beside = None
    if best.tag not in ARTICLE and best.parent is not None:
        beside, follows = best.parent, False
        for n in reversed([n for n in seen.values() if n.parent is beside]):
            heading = n.tag in HEADINGS and follows and n.link_chars <= PROSE_LINKS * n.chars
            if heading or _is_prose(n.chars, n.link_chars, n.sentence):
                kept.add(id(n))
            follows |= id(n) in kept
    for i in kept:
        seen[i].inside = True
    for box, _, _ in found:  # what lies in a kept element is kept
        path = []
        while not box.inside and box.parent is not None and box.points >= 0:
            path.append(box)
            box = box.parent
        for n in path:
            n.inside, n.points = box.inside, -1.0  # settled
    return "\n".join(text for box, text, prose in found if box is beside and prose or box.inside)


def article_text(page: Column) -> Column:
    """``main_text`` as a column."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Per page its id, url, main text and the text's number of code points."""
    return (pages.select("page_id", "url", article_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page, as raw material for a training corpus."""
    return extract_articles(spark.read.parquet(table_path(root, "pages")))
