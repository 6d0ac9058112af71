"""Extract the main text of web pages by two passes of rules over their blocks.

A page is cut into blocks of text at block-level tags. The first pass decides what it can: blocks inside menus,
headers, footers, forms, adverts and the like are out; long blocks with many stop words are in; blocks made of links
are out. The second pass gives each undecided short block the label of its nearest decided
neighbours, those in the same article first.

Forms and names such as "sidebar" or "menu" also stand on elements around a whole page or article. Such a mark says nothing
there: it is dropped around a ``main`` element, and where most of the page's text stands inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he in is it not of on or she that the their they this to was we were with you
    als auch auf aus bei das dem den der des die ein eine einer für im ist mit nicht sich sie sind und von war werden wie zu
    au aux avec ce cette dans de des du elle en est et il la le les mais ne ou par pas plus pour qui que se son sur un une
    al como con del el ella en es esta la las lo los más no para pero por que se sin su sus un una y
    """.split()
)
#: Elements that start and end a block.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead
    title tr ul
    """.split()
)
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("aside button dialog fieldset footer form head header iframe menu nav noscript object option script select style svg template textarea title".split())
#: Those of them that some sites put around the whole page.
WRAPPERS = frozenset("fieldset form".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id and role values that mark menus, notices, adverts and reader comments. After "has-", "no-" and the like they
#: tell what an element holds or lacks, not what it is.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Names of texts by others than the author: these can be longer than the article and are still no part of it.
OTHERS_NAMES = re.compile(r"comments?|consent|cookies?|disqus|gdpr|newsletter|notices?|related|replies|respond|subscribe", re.IGNORECASE)

LONG_WORDS = 12
STOP_DENSITY = 0.1
LINK_DENSITY = 0.4
WRAPPED = 3


#: Places that are outside whatever they hold: by the element itself, and by a name that gives way to ``main`` only.
NEVER, OTHERS = -1, -2


class _Blocks(HTMLParser):
    """Collects blocks as ``[text, characters in links, place, article number]``.

    A place is the sequence of marks around a block: 0 for none, NEVER, OTHERS, or a number from 1 on with its outer place in ``outer``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int]] = []  # with the place around the element
        self.places: dict[tuple[int, str], int] = {}
        self.outer = [0]
        self.place = self.links = self.article = self.articles = self.linked = 0
        self.parts: list[str] = []

    def cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.place, self.article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.cut()
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag == "p" or tag == "li":  # these end an open one of their kind
            self.leave(tag, upto=("p", "b", "i", "em", "strong", "span", "a", "font", "u", "li")[: 9 if tag == "p" else 10])
        if tag in ("article", "main") and not self.article:
            self.articles += 1
            self.article = self.articles
        self.open.append((tag, self.place))
        self.place = self.inside(tag, attrs)
        self.links += tag == "a"

    def inside(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The place inside an element that starts here."""
        if self.place == NEVER or tag in ("html", "body", "article"):
            return self.place
        if tag == "main":
            return 0
        # A heading group inside an article is part of it, unlike the header of a page.
        if tag in OUTSIDE - WRAPPERS and not (tag == "header" and self.article) or any(key == "hidden" for key, _ in attrs):
            return NEVER
        names = [name[1].lower() for key, value in attrs if value and key in ("class", "id", "role") for name in OUTSIDE_NAMES.finditer(value)]
        if self.place == OTHERS or any(map(OTHERS_NAMES.fullmatch, names)):
            return OTHERS
        mark = names[0] if names else tag if tag in WRAPPERS else None
        if mark is None:
            return self.place
        if (self.place, mark) not in self.places:
            self.places[self.place, mark] = len(self.outer)
            self.outer.append(self.place)
        return self.places[self.place, mark]

    def leave(self, tag: str, upto: tuple[str, ...] | None = None) -> None:
        """Close the innermost open ``tag`` and all inside it; with ``upto``, only across those elements."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.place = self.open[k][1]
                for name, _ in self.open[k:]:
                    self.links -= name == "a"
                    if name in ("article", "main") and not any(t in ("article", "main") for t, _ in self.open[:k]):
                        self.article = 0
                del self.open[k:]
                return
            if upto and self.open[k][0] not in upto:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.cut()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in ("script", "style"):
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.cut()
    inside = _article_places(page)
    blocks = [(text, linked, place not in inside, article) for text, linked, place, article in page.blocks]
    labels = [_first_pass(*block) for block in blocks]
    decided = _nearest([label is not None for label in labels])
    unmarked = _nearest([label is not None and not block[2] for label, block in zip(labels, blocks, strict=True)])
    return "\n\n".join(block[0] for i, block in enumerate(blocks) if _second_pass(i, labels, blocks, unmarked[i], decided[i]))


def _article_places(page: _Blocks) -> set[int]:
    """The places whose blocks may be main text: the unmarked one, and from there inwards those whose mark stands around the article.

    A mark does if it holds the only articles, or more than WRAPPED times the text around it, links aside. A sidebar seldom
    does, even beside a short article.
    """
    held = [[0, 0] for _ in page.outer]  # characters in articles, and all
    for text, linked, place, article in page.blocks:
        if place >= 0:
            size = max(0, len(text) - linked)
            held[place][0] += size if article else 0
            held[place][1] += size
    own = [tuple(sizes) for sizes in held]
    fullest = [0] * len(held)
    for place in range(len(held) - 1, 0, -1):  # inner places have higher numbers
        outer = page.outer[place]
        held[outer] = [x + y for x, y in zip(held[outer], held[place], strict=True)]
        if not fullest[outer] or held[place] > held[fullest[outer]]:
            fullest[outer] = place
    place, inside = 0, {0}
    while (inner := fullest[place]) and (held[inner][0] > 0 == own[place][0] or held[inner][1] > WRAPPED * own[place][1]):
        inside.add(inner)
        place = inner
    return inside


def _first_pass(text: str, linked: int, outside: bool, article: int) -> bool | None:
    """True: main text. False: not. None: too short or too odd to say."""
    if outside:
        return False
    words = text.lower().split()
    if linked > LINK_DENSITY * len(text) and not (article and linked < len(text) and len(words) >= LONG_WORDS):
        return None if article else False
    stops = sum(word.strip(".,;:!?()\"'") in STOP_WORDS for word in words)
    return True if len(words) >= LONG_WORDS and stops >= STOP_DENSITY * len(words) else None


def _nearest(wanted: list[bool]) -> list[list[int]]:
    """For every place, the nearest wanted places before and after it; fewer than two at the ends."""
    near: list[list[int]] = [[] for _ in wanted]
    for places in (range(len(wanted)), reversed(range(len(wanted)))):
        last = None
        for i in places:
            if last is not None:
                near[i].append(last)
            if wanted[i]:
                last = i
    return near


def _second_pass(i: int, labels: list[bool | None], blocks: list[tuple[str, int, bool, int]], unmarked: list[int], decided: list[int]) -> bool:
    """An undecided block follows the nearest decided one: of its own article if it has one, else first of the unmarked text outside articles."""
    if labels[i] is not None:
        return labels[i]
    article = blocks[i][3]
    near = [k for k in unmarked if blocks[k][3] == article]
    if not near and not article:
        near = decided
    if not near:
        return bool(article)
    return bool(labels[min(near, key=lambda k: (abs(k - i), not labels[k]))])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Null and empty pages, and pages without main text, give an empty text. Broken markup is read as far as it
    goes: unclosed elements end with the page. Ids and addresses are passed on as they are.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")


def html_text_query(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
