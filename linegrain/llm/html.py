"""Main text of web pages, without the template of their site.

Each page is parsed into a tree, in time linear in its length however broken it is.
Elements that never hold main text (menus, headers, footers, forms, adverts, notices,
comments) go by their tag, role or class, whatever their size. A class or id can also name
the layout around the main text (``has-sidebar``, ``comments-open``); such an element stays
if it holds an article, or if the page has no text of its own outside it.

What a site repeats without such marks is found by its pages: every remaining element
subtree is hashed, Spark counts on how many different pages of a host each hash occurs, and
subtrees that recur on many of them are deleted. Where a page marks no article, numbers
outside paragraphs and headings are masked first, so that "Read all 12 replies" recurs as well.

Where a page marks its article, paragraphs in it are the author's own words, and stay even
if other pages of the host repeat them; only boxes inside the article can be template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import saved

#: Different pages of a host that make a subtree part of its template. On a host with fewer
#: than twice as many pages, half of them are enough, if they are ``LEAST_PAGES`` or more.
MIN_PAGES = 10
LEAST_PAGES = 3

_START = re.compile(r"<(?:(/?)([A-Za-z][^\s/>]*+)|!--|[!?])")
#: What can follow inside a tag: its end, or a quoted value.
_NEXT = re.compile(r">|=\s*+[\"']")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]++)))?+")
#: Elements without content.
_VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
#: Elements whose content is no markup.
_RAW = {*"script style textarea title noscript template iframe xmp".split()}
#: Elements that never hold main text.
_NEVER = _RAW | {*"head nav header footer aside form menu button select option dialog svg canvas object audio video".split()}
_ROLES = {*"navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split()}
#: Words of class and id attributes that mark such elements.
_MARKS = {
    *"ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion banner "
    "cookie cookies consent gdpr notice notices popup modal newsletter subscribe comment comments disqus replies respond sidebar "
    "side aside widget widgets nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer share sharing "
    "social related recommended login signup skip".split()
}
#: Beside such a word, these can name the layout around the main text.
_LAYOUT = {*"has with without no wrap wrapper container layout page site content main body column columns grid row open fixed sticky".split()}
#: Names that start with these give the topic of a text.
_TOPICS = {*"category tag topic".split()}
#: Elements that start and end a block of text.
_BLOCKS = {
    *"address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
}
#: An opening tag here closes an open element of these kinds first.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
} | {t: {"p"} for t in _BLOCKS - {"br", "li", "dt", "dd", "tr", "td", "th", "html", "body"}}
_PROSE = {*"p h1 h2 h3 h4 h5 h6 blockquote pre".split()}
_HASHED = _BLOCKS - {"br", "hr"}
_TITLES = {*"a h1 h2 h3 h4 h5 h6".split()}
_NUMBER = re.compile(r"\d+")
_WORD = re.compile(r"[^\W\d_]{2,}+")


_BOX, _AROUND = 1, 2  # what the names of an element say: a box beside the main text, or perhaps the layout around it


class _Element:
    __slots__ = ("tag", "parent", "block", "content", "dropped", "named")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, named: int = 0):
        self.tag, self.parent, self.content, self.dropped, self.named = tag, parent, [], dropped, named
        self.block = self if parent is None or tag in _BLOCKS else parent.block  # the innermost block around its content


def _named(names: str) -> int:
    """What class and id say about an element."""
    found = 0
    for name in names.split():
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words[0] not in _TOPICS and not _MARKS.isdisjoint(words):
            if _LAYOUT.isdisjoint(words):
                return _BOX
            found = _AROUND
    return found


def _judge(tag: str, attrs: str) -> tuple[bool, int]:
    """Whether an element goes for its tag, role or state, and what its names say."""
    if tag in _NEVER:
        return True, 0
    if not attrs or attrs.isspace() or tag in ("html", "body", "main"):
        return False, 0
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attrs)}
    firm = found.get("role", "").lower() in _ROLES or "hidden" in found or found.get("aria-hidden") == "true"
    return firm and tag != "article", _named(f"{found.get('class', '')} {found.get('id', '')}")


def _end_of_tag(page: str, at: int) -> int:
    """Where the tag ends whose attributes start at ``at``; -1 if its quotes leave no end."""
    while found := _NEXT.search(page, at):
        if found[0] == ">":
            return found.start()
        at = page.find(found[0][-1], found.end()) + 1
        if not at:
            break
    return -1


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of each tag.

    Comments and declarations have no name. A tag with raw content ends after that content.
    Once a quote would swallow the rest of the page, quotes no longer count, so no part of
    the page is searched again and again.
    """
    at, quotes = 0, True
    while found := _START.search(page, at):
        start, inner = found.span()
        closes, tag = bool(found[1]), (found[2] or "").lower()
        if found[0] == "<!--":
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        end = _end_of_tag(page, inner) if tag and quotes else -1
        if end < 0:
            quotes = quotes and not tag
            end = page.find(">", inner)
            if end < 0:
                return  # the rest is text
        at = end + 1
        if tag in _RAW and not closes:
            close = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            at = close.end() if close else len(page)
        yield start, at, closes, tag, page[inner:end]


def parse(page: str) -> _Element:
    """The element tree of a page; text stays as written between tags. Never fails."""
    root = at = _Element("", None)
    open_: Counter[str] = Counter()  # open elements of each kind

    def outside(tag: str) -> _Element:
        """The element around the innermost open ``tag``; all that is open within is closed."""
        node = at
        while node.tag != tag:
            open_[node.tag] -= 1
            node = node.parent
        open_[tag] -= 1
        return node.parent

    end = 0
    for start, after, closes, tag, attrs in _tags(page):
        if start > end:
            at.content.append(page[end:start])
        end = after
        if closes:
            if open_[tag] > 0:
                at = outside(tag)
        elif tag:
            if at.block.tag in _CLOSES.get(tag, ()):
                at = outside(at.block.tag)
            new = _Element(tag, at, *_judge(tag, attrs))
            at.content.append(new)
            if tag not in _VOID and tag not in _RAW and not attrs.endswith("/"):
                at = new
                open_[tag] += 1
    if end < len(page):
        at.content.append(page[end:])
    _drop_boxes(root)
    return root


def _walk(root: _Element) -> Iterator[tuple[_Element | str, bool]]:
    """Elements (entered: true, left: false) and texts of a tree in page order."""
    stack: list = [(root, True)]
    while stack:
        node, entered = stack.pop()
        yield node, entered
        if entered and isinstance(node, _Element) and not node.dropped:
            stack.append((node, False))
            stack.extend((child, True) for child in reversed(node.content))


def _drop_boxes(root: _Element) -> None:
    """Drop elements whose names mark them as boxes, except those around the main text.

    An article that is marked itself, such as a comment, does not keep the elements around
    it, and goes if the page has another article. The root is named ``_AROUND`` if elements
    with such names are left.
    """
    holds = [False]  # of each open element: whether it holds the main text
    articles = []
    for node, entered in _walk(root):
        if isinstance(node, str) or node.dropped or node is root:
            continue
        if entered:
            holds.append(False)
            continue
        if holds.pop():
            node.named = 0
        elif node.tag == "article":
            if node.named == _BOX:
                articles.append(node)
                continue
            node.named = 0
        elif node.tag != "main":
            node.dropped = node.named == _BOX
            root.named = root.named or node.named * (node.named == _AROUND)
            continue
        holds[-1] = True
    for node in articles:
        node.dropped = holds[0]


def _drop_unless_around(root: _Element) -> None:
    """Drop elements that may be layout, where there is main text outside them.

    Headings and links alone, such as the name of the site, are no main text.
    """
    scopes: list[tuple[_Element, list, list]] = [(root, [], [])]  # such an element, text of its own, such elements in it
    titles = 0  # open headings and links
    for node, entered in _walk(root):
        if isinstance(node, str):
            if not titles and not scopes[-1][1] and not node.isspace():
                scopes[-1][1].append(True)
        elif not node.dropped:
            if node.tag in _TITLES:
                titles += 1 if entered else -1
            if node.named == _AROUND and node is not root:
                if entered:
                    scopes[-1][2].append(node)
                    scopes.append((node, [], []))
                else:
                    _settle(scopes.pop())
    _settle(scopes.pop())


def _settle(scope: tuple[_Element, list, list]) -> None:
    _, own, within = scope
    for node in within if own else ():
        node.dropped = True


def _main(root: _Element) -> list[_Element]:
    """The page's articles, or else its main element, or else all of it."""
    for tag in ("article", "main"):
        found, inside = [], 0
        for node, entered in _walk(root):
            if isinstance(node, _Element) and node.tag == tag and not node.dropped:
                if entered and not inside:
                    found.append(node)
                inside += 1 if entered else -1
        if found:
            return found
    return [root]


def blocks(roots: list[_Element]) -> list[str]:
    """Texts of the blocks below ``roots``, white space made single and references decoded."""
    found, open_ = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(open_)).split())
        if text:
            found.append(text)
        open_.clear()

    for root in roots:
        for node, _ in _walk(root):
            if isinstance(node, str):
                open_.append(node)
            elif node.tag in _BLOCKS:
                close()
        close()
    return found


def _masked(text: str) -> str:
    """``text`` with its numbers made equal, unless they are all there is to it."""
    masked = _NUMBER.sub("0", text)
    return masked if masked != text and len(_WORD.findall(text)) > 1 else text


def subtrees(roots: list[_Element]) -> list[tuple[int, _Element]]:
    """Hashes of the element subtrees below a page's main elements that can be template."""
    marked = roots[0].tag != ""
    found = []
    for root in roots:
        open_: list[tuple[_Element, object]] = []
        for node, entered in _walk(root):
            if isinstance(node, str):
                if open_:
                    inner, digest = open_[-1]
                    text = " ".join(node.split())
                    if not marked and inner.block.tag not in _PROSE:
                        text = _masked(text)
                    digest.update(b"\0" + text.encode("utf-8", "replace"))
            elif node.dropped or node is root:
                continue
            elif entered:
                open_.append((node, blake2b(node.tag.encode("utf-8", "replace"), digest_size=8)))
            else:
                _, digest = open_.pop()
                value = digest.digest()
                if open_:
                    open_[-1][1].update(b"\1" + value)
                if node.tag in _HASHED and not (marked and node.tag in _PROSE):
                    found.append((int.from_bytes(value, "big", signed=True), node))
    return found


def extract(page: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The main text of one page without the subtrees whose hashes are in ``template``."""
    tree = parse(page or "")
    roots = _main(tree)
    for value, node in subtrees(roots) if template else ():
        if value in template:
            node.dropped = True
    if tree.named:
        for root in roots:
            _drop_unless_around(root)
    return " ".join(blocks(roots))


def _templates(seen: DataFrame, min_pages: int) -> DataFrame:
    """``host, subtree`` of the subtrees on enough different pages of their host.

    ``seen`` are ``host, subtree, content``; subtree 0 stands for the page itself, so its
    count is the host's number of different pages.
    """
    counts = saved(seen.groupBy("host", "subtree", "content").agg(F.lit(1)).groupBy("host", "subtree").agg(F.count("*").alias("n")))
    counts = counts.filter(F.col("n") >= min(LEAST_PAGES, min_pages))
    part = F.pmod("subtree", F.lit(16)).alias("part")  # spreads the subtrees of a large host
    small = counts.filter((F.col("subtree") == 0) & (F.col("n") < 2 * min_pages))
    small = small.select("host", F.col("n").alias("pages"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part"))
    rare = counts.filter((F.col("subtree") != 0) & (F.col("n") < min_pages)).select("host", "subtree", "n", part.cast("int"))
    rare = rare.join(small, ["host", "part"]).filter(2 * F.col("n") >= F.col("pages"))
    common = counts.filter((F.col("subtree") != 0) & (F.col("n") >= min_pages))
    return common.select("host", "subtree").union(rare.select("host", "subtree"))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` joins the blocks of the main text by a space; it is empty for null and empty
    pages. Pages with the same text count once towards a template, so copies of an article
    do not delete it. Pages without a host share one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    @F.pandas_udf("text string, subtrees array<long>")
    def first_look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page in batch:
                roots = _main(parse(page))
                out.append((" ".join(blocks(roots)), list({0, *(value for value, _ in subtrees(roots))})))
            yield pd.DataFrame(out, columns=["text", "subtrees"])

    key = [F.xxhash64("host", "html").alias("k1"), F.hash("html", "host").alias("k2")]
    seen = rows.select("host", *key, first_look("html").alias("x")).select(
        "host", "k1", "k2", F.xxhash64("x.text").alias("content"), F.explode("x.subtrees").alias("subtree")
    )
    seen = saved(seen)
    template = saved(_templates(seen, min_pages))
    delete = seen.join(template, ["host", "subtree"]).groupBy("k1", "k2").agg(F.collect_set("subtree").alias("template"))

    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, templates in batches:
            yield pd.Series([extract(p, set() if t is None else set(t)) for p, t in zip(texts, templates)], dtype=object)

    found = rows.select("page_id", "url", "html", *key).join(delete, ["k1", "k2"], "left")
    return found.select("page_id", "url", clean("html", "template").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
