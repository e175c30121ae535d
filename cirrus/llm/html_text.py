"""Main text of web pages by composite text density.

Running text has many characters per tag and few of them in links; menus are the opposite.
Every element gets a density: characters per tag, adjusted for links. The article is the
element whose children's densities sum highest, widened to the largest element around it
that is still as dense as the page body as a whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; it ends only at their own end tag.
RAW_TAGS = frozenset("script style textarea title noscript iframe xmp template".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never belong to the article. A header inside an article holds its title.
OUTSIDE_TAGS = frozenset("head nav footer aside form button select menu dialog svg".split()) | RAW_TAGS
ARTICLE_TAGS = frozenset(["article", "main"])
#: Names in class, id or role that mark a menu, notice, advert or reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related respond replies share sharing sidebar sitemap social sponsor sponsored subscribe widget".split()
)
#: What such a name may end in: "comments-area" is comments, "related-work" is not related pages.
HOLDER_NAMES = frozenset(
    "area articles author bar block body bottom box button buttons container content entries form group header heading icons inner item items "
    "left link links list main media meta outer overlay panel placeholder posts primary reply right row secondary section signup slot "
    "stories tabs text thread title toggle top trail unit widget widgets wrap wrapper".split()
)
#: "no-sidebar" and "has-sidebar" describe the page around or without one.
LAYOUT_NAMES = frozenset("has hide no with without".split())
#: Names of what is never the article, however long it is.
NEVER_ARTICLE = frozenset("ad ads adbox advert advertisement advertising comment comments commentlist consent cookie cookies disqus replies".split())
#: Elements that a new element of the same kind closes.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
CLOSES |= {tag: ("p",) for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
#: An end tag or implied end does not reach beyond these.
SCOPES = frozenset("table td th button article section div body html ul ol dl".split())
#: End tags of these blocks close whatever is open inside, up to the table or cell around them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header "
    "hgroup main menu nav ol search section summary ul".split()
)
TABLE_SCOPES = frozenset("table caption td th".split())

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)


class Element:
    """An element with its place in the tree and the sums its density is made of."""

    __slots__ = ("tag", "parent", "outside", "children", "chars", "tags", "link_chars", "link_tags", "density", "name", "plain")

    def __init__(self, tag: str, parent: Element | None, outside: bool):
        self.tag, self.parent, self.outside = tag, parent, outside
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.name: str | None = None  # the name that marks it as outside the article
        self.plain = 0  # characters outside links


def _is_outside(tag: str, attributes: str, parent: Element) -> bool:
    if parent.outside or tag in OUTSIDE_TAGS:
        return True
    if tag == "header":
        above = parent
        while above.parent and above.tag not in ARTICLE_TAGS:
            above = above.parent
        return above.tag not in ARTICLE_TAGS
    return tag not in ("html", "body") and tag not in ARTICLE_TAGS and bool(_HIDDEN.search(attributes))


def _outside_name(attributes: str) -> str | None:
    """The listed name that a class, id or role is or clearly ends in."""
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        parts = [part for part in re.split(r"[_-]+", name) if part]
        while len(parts) > 1 and (parts[-1] in HOLDER_NAMES or parts[-1].isdigit()):
            parts.pop()
        if parts and parts[-1] in OUTSIDE_NAMES and LAYOUT_NAMES.isdisjoint(parts):
            return parts[-1]
    return None


def _leave_out_named(root: Element, elements: list[Element]) -> None:
    """Mark elements as outside by their names, except those that hold the page's article or most of its text."""
    for element in reversed(elements):
        element.plain += sum(len(child.strip()) for child in element.children if isinstance(child, str))
        if element.outside or element.tag == "a":
            element.plain = 0
        if element.parent:
            element.parent.plain += element.plain
    articles = [element for element in elements if element.tag in ARTICLE_TAGS and not element.outside and not element.name]
    above, around = max(articles, key=lambda element: element.plain, default=None), set()
    while above:
        around.add(id(above))
        above = above.parent
    for element in elements:
        if element.parent and element.parent.outside:
            element.outside = True
        elif element.name and element.tag not in ("html", "body") and element.tag not in ARTICLE_TAGS and id(element) not in around:
            element.outside = element.outside or element.name in NEVER_ARTICLE or 2 * element.plain <= root.plain


def parse(html: str) -> tuple[Element, list[Element]]:
    """The page's root and all its elements, parents first. Unclosed elements end with their parent."""
    root = Element("#page", None, False)
    elements, open_now, at = [root], root, 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            open_now.children.append(unescape(html[at : found.start()]))
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            above = open_now
            stops = TABLE_SCOPES if tag in BLOCK_TAGS else () if tag in SCOPES else SCOPES
            while above.parent and above.tag != tag and above.tag not in stops:
                above = above.parent
            if above.tag == tag:
                open_now = above.parent
            continue
        if not html.endswith(">", 0, at):
            break  # the page ends inside a tag
        if tag in CLOSES:
            above = open_now
            while above.parent and above.tag not in CLOSES[tag] and above.tag not in SCOPES:
                above = above.parent
            if above.tag in CLOSES[tag]:
                open_now = above.parent
        attributes = found[3] or found[6] or ""
        element = Element(tag, open_now, _is_outside(tag, attributes, open_now))
        element.name = _outside_name(attributes) if attributes and not element.outside else None
        open_now.children.append(element)
        elements.append(element)
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID_TAGS:
            open_now = element
    if at < len(html) and not html.startswith("<", at):
        open_now.children.append(unescape(html[at:]))
    _leave_out_named(root, elements)
    return root, elements


def _measure(root: Element, elements: list[Element]) -> None:
    """Densities of all elements, from sums gathered from the leaves up."""
    for element in reversed(elements):
        own = sum(len(child.strip()) for child in element.children if isinstance(child, str))
        element.chars += own
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent:
            above = element.parent
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    share = root.link_chars / max(root.chars, 1)
    for element in elements:
        chars, tags = element.chars, max(element.tags, 1)
        if chars:
            links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
            base = math.log(chars / max(chars - element.link_chars, 1) * element.link_chars + share * chars + math.e)
            element.density = chars / tags * math.log(chars / links * tags / link_tags + 1e-9) / max(math.log(base + 1), 0.5)


def _article(root: Element, elements: list[Element]) -> Element | None:
    inside = [element for element in elements if not element.outside and element.chars]
    if not inside:
        return None
    total = {id(e): sum(c.density for c in e.children if isinstance(c, Element) and not c.outside) for e in inside}
    best = max(inside, key=lambda element: total[id(element)])
    body = next((element for element in elements if element.tag == "body"), root)
    above = best
    while above is not body and above.parent and above.parent is not body:
        above = above.parent
        if above.density >= body.density or above.tag in ARTICLE_TAGS:
            best = above
    if best.tag in INLINE_TAGS or best.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td"):
        best = best.parent  # one paragraph is not the article; what stands beside it belongs to it
    return best


def _blocks(element: Element) -> Iterator[str]:
    """Text pieces in page order, with a line feed at each edge of a block."""
    pending: list[Element | str] = [element]
    while pending:
        node = pending.pop()
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield " "
        elif not node.outside:
            edge = "" if node.tag in INLINE_TAGS else "\0"
            pending.append(edge)
            pending.extend(reversed(node.children))
            pending.append(edge)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a page without one."""
    if not html:
        return ""
    root, elements = parse(html.replace("\0", " "))
    _measure(root, elements)
    article = _article(root, elements)
    if article is None:
        return ""
    blocks = (" ".join(block.split()) for block in "".join(_blocks(article)).split("\0"))
    return "\n".join(block for block in blocks if block)


TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every page, whatever its length.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by a line feed. Menus, page headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out, and so is markup that
    a cut-off page ends in. Null or empty html gives an empty text; repeated rows give
    repeated results; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                lengths = pa.array(map(len, texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), lengths], schema=TEXTS)

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id bigint, url string, text string, n_chars bigint")
