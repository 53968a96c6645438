"""Main text of web pages by tree scoring.

Each paragraph gives points for its length and commas to the elements around it, fewer the further
out they are, and links take points away.  The element with the most points holds the article; its
siblings stay if they read like a part of it.

Names such as "sidebar" or "social" speak against an element, but also stand on wrappers and on articles
themselves.  So an element that bears one goes only if it doesn't hold the page's title or article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
PROSE = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements that never hold article text.
DROPPED = set("aside button canvas datalist dialog fieldset footer head iframe menu nav noscript object script select style svg template textarea title video audio".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: A start tag closes an open element of these kinds, up to the nearest element named second.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "tr": ({"tr"}, {"table"})}
#: Class names and ids of page furniture, matched as whole words.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|adsense|banners?|sponsor(ed|s)?|promos?|promotions?|sidebars?|menus?|nav|navbar|navigation|"
    r"footers?|masthead|breadcrumbs?|comments?|disqus|replies|respond|cookies?|consent|gdpr|notices?|alerts?|pop-?ups?|modals?|overlays?|newsletters?|"
    r"subscribe|subscription|signup|login|shar(e|ing)|social|related|recommend(ed|ations)?|widgets?|toolbar|pagination|pager|paywall|disclaimer|skip)(?![a-z])"
)
LAYOUT = re.compile(r"(^|[-_])(has|no|with|without)[-_]")
HEADER = re.compile(r"(?<![a-z])(site|page|top|global|main)?[-_]?header(?![a-z])")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


#: Share of a page's points from which an element with a title, or an article, is more than page furniture.
WRAPPER_SHARE = 0.25
#: Parts of a paragraph's points for the element that holds it, the next two around that, and all further ones.
NEAR_PARTS, FAR_PART = (1, 1 / 2, 1 / 6), 1 / 9


class Element:
    """A block element with the points its paragraphs give it.

    ``dropped`` elements hold no article text; ``suspect`` ones bear the name of page furniture.  Sums of a
    whole subtree are made once, at the end of the page.
    """

    __slots__ = ("tag", "look", "parent", "dropped", "suspect", "in_article", "titled", "near", "points", "chars", "link_chars", "out", "kept")

    def __init__(self, tag: str, look: str, parent: Element | None, dropped: bool, suspect: bool = False):
        self.tag, self.look, self.parent, self.dropped, self.suspect = tag, look, parent, dropped, suspect
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.titled = not dropped and (tag == "h1" or tag in ("article", "main") and not suspect)
        self.near = self.points = self.chars = self.link_chars = 0
        self.out = self.kept = False

    def ancestors(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return (self.near + FAR_PART * self.points) * (1 - self.link_density())


class PageReader(HTMLParser):
    """Collects a page's text blocks, each with the element it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("html", "", None, False)
        self.elements = [self.at]
        self.open = Counter(["html"])
        self.blocks: list[tuple[str, Element, int]] = []
        self.pieces: list[str] = []
        self.links = self.link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS or tag in DROPPED:
            self.end_block()
            if tag in BLOCKS:
                self._close({"p"}, {"td", "th", "table", "button"})
            if tag in CLOSES:
                self._close(*CLOSES[tag])
            look = " ".join(v for k, v in attrs if k in ("class", "id") and v)
            self.at = Element(tag, look, self.at, self.at.dropped or self._empty(tag, dict(attrs)), self._suspect(tag, dict(attrs)))
            self.elements.append(self.at)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag != "svg":  # of the elements read here, only a drawing can close itself
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS or tag in DROPPED:
            self.end_block()
            self._close({tag}, {"body"} if tag not in ("html", "body") else set())

    def handle_data(self, data):
        if not self.at.dropped:
            self.pieces.append(data)
            if self.links:
                self.link_chars += len(data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` stands before it."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.ancestors():
            if element.tag in tags:
                for closed in self.at.ancestors():
                    if closed.parent:
                        self.open[closed.tag] -= 1
                    if closed is element:
                        break
                self.at = element.parent or element
                return
            if element.tag in within:
                return

    def _empty(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "main"):
            return False
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        return tag in DROPPED or hidden or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in DROPPED_ROLES

    def _suspect(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "main"):
            return False
        names = [CAMEL.sub("-", name).lower() for key in ("class", "id") for name in (attrs.get(key) or "").split()]
        if not self.at.in_article and (tag == "header" or any(HEADER.search(name) for name in names)):
            return True
        return tag == "form" or any(FURNITURE.search(name) and not LAYOUT.search(name) for name in names)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.at, min(self.link_chars, len(text))))
        self.pieces.clear()
        self.link_chars = 0


def _weigh(elements: list[Element], blocks: list[tuple[str, Element, int]]) -> None:
    """Give every element the points, characters and link characters of ``blocks`` below it."""
    for element in elements:
        element.near = element.points = element.chars = element.link_chars = 0
    for text, at, link_chars in blocks:
        points = 1 + text.count(",") + min(len(text) // 100, 3)
        holder = at.parent if at.tag in PROSE and at.parent else at
        holder.points += points
        for part, element in zip(NEAR_PARTS, holder.ancestors()):
            element.near += points * (part - FAR_PART)
        at.chars += len(text)
        at.link_chars += link_chars
    for element in reversed(elements[1:]):
        element.parent.points += element.points
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _without_furniture(elements: list[Element], blocks: list[tuple[str, Element, int]]) -> list[tuple[str, Element, int]]:
    """The blocks outside elements that are furniture by name and hold neither title nor article."""
    _weigh(elements, blocks)
    for element in reversed(elements[1:]):
        element.parent.titled |= element.titled and not (element.suspect and element.tag != "article")
    least = WRAPPER_SHARE * elements[0].points
    for element in elements[1:]:
        wrapper = (element.titled or element.tag == "article") and element.points >= least and element.tag != "header"
        element.out = element.parent.out or element.suspect and not wrapper
    return [block for block in blocks if not block[1].out]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    elements, blocks = reader.elements, _without_furniture(reader.elements, reader.blocks)
    if not blocks:
        return ""
    _weigh(elements, blocks)
    best = max((e for e in elements if e.chars and e.tag not in PROSE), key=Element.score)
    for element in best.ancestors():
        if element.tag in ("article", "main"):
            best = element

    def belongs(element: Element) -> bool:
        if element is best:
            return True
        if element.parent is not best.parent or element.link_density() > 0.33:
            return False
        alike = element.tag == best.tag and element.look == best.look
        return alike or element.tag in PROSE or element.score() >= 0.2 * best.score()

    for element in elements:
        element.kept = bool(element.parent and element.parent.kept) or belongs(element)
    return "\n\n".join(text for text, at, _ in blocks if at is best.parent or at.kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    A missing or empty page, or one without article text, has an empty text.  Repeated rows give
    repeated results, other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.record_batch({
                    "page_id": part.column(0), "url": part.column(1),
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64()),
                })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
