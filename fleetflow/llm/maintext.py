"""The main text of web pages, separated from boilerplate by a minimum cut."""

import math
import re
from collections import Counter, deque
from html.parser import HTMLParser
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head script style template noscript svg math iframe object canvas audio video select textarea button "
                   "datalist map".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Which open elements a new one closes, up to the nearest of the second set.
CLOSES = {tag: ({tag}, {"ul", "ol", "dl", "table"}) for tag in ("li", "option", "tr")} | {
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
#: Elements and words of class, id and role attributes that mark the parts of a page.
MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
MAIN_WORDS = frozenset("article articlebody blogpost content entry main post story".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended related "
    "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar trending widget".split())
HEADER_WORDS = frozenset("header masthead".split())
#: Words that say nothing of their own beside one of ``SIDE_WORDS``: ``share-buttons`` is a share part, ``share-price`` need not be.
PLAIN_WORDS = MAIN_WORDS | frozenset(
    "area articles bar block body bottom box btn button buttons card center container group holder icon icons inline inner item items "
    "js left link links list message mid middle module outer overlay panel placeholder posts region right row section sticky "
    "slot space stories text title top unit us wrap wrapper zone".split())
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Scores are in hundredths of log odds of being main text.
MAIN_PART, DOUBTFUL_PART, SIDE_PART, HIDDEN_PART = 450, 100, -900, -1000
#: Capacity of the edge between blocks in a row, and of the edge between blocks with one parent.
NEXT, SIBLING = 20, 80


def mark(tag: str, attributes: dict[str, str | None]) -> str:
    """What an element's name and attributes say of its text: hidden, side, doubtful, main, header or nothing.

    Doubtful elements have a side word only within longer names, beside words with a meaning of their own.
    """
    if tag in ("html", "body"):
        return ""
    given = [{x.lower() for x in NAMES.findall(name)} for k in ("class", "id", "role") for name in (attributes.get(k) or "").split()]
    names = set().union(*given)
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(
            r"display\s*:\s*none", attributes.get("style") or ""):
        return "hidden"
    if tag in SIDE_TAGS:
        return "side"
    if names & SIDE_WORDS and tag not in MAIN_TAGS:
        return "side" if any(x & SIDE_WORDS and x <= SIDE_WORDS | PLAIN_WORDS for x in given) else "doubtful"
    if tag in MAIN_TAGS or names & MAIN_WORDS:
        return "main"
    return "header" if tag == "header" or names & HEADER_WORDS else ""


def spread(elements: list[tuple[int, str, str]], wrappers: set[int], inner: set[int]) -> list[int]:
    """The score that each element gives its text, from its mark and the score around it.

    ``wrappers`` are not taken as boilerplate whatever their mark; ``inner`` are main parts also within boilerplate.
    """
    scores = [0]
    for i, (parent, _, kind) in enumerate(elements[1:], 1):
        around = scores[parent]
        if kind == "hidden" or around == HIDDEN_PART:
            around = HIDDEN_PART
        elif i in inner or kind == "main" and around >= 0:
            around = MAIN_PART
        elif around > 0 and kind == "doubtful":
            around = DOUBTFUL_PART
        elif around >= 0 and i not in wrappers and (kind in ("side", "doubtful") or kind == "header" and not around):
            around = SIDE_PART
        scores.append(around)
    return scores


def part_scores(elements: list[tuple[int, str, str]], found: list[tuple[str, int, int, int]]) -> list[int]:
    """The score of each element, where marks that wrap the page's content do not make it boilerplate.

    An element with over three quarters of the text is such a wrapper, if no text is in a main part
    otherwise. Within boilerplate, a ``main`` element is still a main part, and so is an ``article`` with more
    text than all that stands outside boilerplate; shorter ones are comments or teasers.
    """
    scores, size = spread(elements, set(), set()), [0] * len(elements)
    for text, _, i, _ in found:
        size[i] += len(text)
    outside = sum(n for n, x in zip(size, scores) if x >= 0)
    has_main = any(n and x > 0 for n, x in zip(size, scores))
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i][0]] += size[i]
    wrappers = set() if has_main else {i for i, n in enumerate(size) if 4 * n > 3 * size[0]}
    inner = {i for i, (_, tag, kind) in enumerate(elements) if kind == "main" and scores[i] == SIDE_PART and (
        tag == "main" or tag == "article" and size[i] > outside)}
    return spread(elements, wrappers, inner) if wrappers or inner else scores


class Blocks(HTMLParser):
    """Cuts a page into blocks of text: ``found`` has (text, letters in links, element, parent element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int]] = []
        #: All elements: number of the parent, name, mark.
        self.elements: list[tuple[int, str, str]] = [(0, "", "")]
        #: Open elements: name, element number; the last block element holds the text that comes.
        self.open: list[tuple[str, int]] = [("", 0)]
        self.count: Counter[str] = Counter()
        self.unseen = self.links = self.linked = 0
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                blocks = islice((x[1] for x in reversed(self.open) if x[0] not in INLINE), 1, 2)
                self.found.append((text, self.linked, self.open[-1][1], next(blocks, 0)))
            self.text, self.linked = [], 0

    def pop_to(self, k: int) -> None:
        closed = [x[0] for x in self.open[k:]]
        if self.unseen == sum(x in UNSEEN for x in closed) and any(
                x not in INLINE for x in takewhile(lambda x: x not in UNSEEN, closed)):
            self.end_block()
        for tag, _ in self.open[k:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
            self.count[tag] -= 1
        del self.open[k:]

    def close_open(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        if not any(self.count[x] for x in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self.pop_to(k)
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in IN_HEAD:
            self.close_open({"head"}, set())
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        # An icon within a paragraph may have a title or other elements, which do not end the paragraph.
        if tag not in INLINE and tag not in UNSEEN and not self.unseen:
            self.close_open({"p"}, {"table", "button", "div", "section", "article"})
            self.end_block()
        if tag == "hr":
            return
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        self.count[tag] += 1
        self.elements.append((self.open[-1][1], tag, mark(tag, dict(attrs))))
        self.open.append((tag, len(self.elements) - 1))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.pop_to(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)


def block_score(text: str, linked: int, around: int) -> int:
    """Log odds, in hundredths, that a block is main text: its part of the page, length, sentences and links.

    Within a main part, links are text like any other, such as a list of sources.
    """
    words = text.count(" ") + 1
    ends = text[-1] in ".!?…:;\"'”»)"
    links = 0 if around == MAIN_PART else min(1.0, linked / len(text))
    return round(around - 250 + 80 * math.log2(1 + words) * (1 if ends else 0.6) + 80 * ends - 500 * links)


def source_side(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with a positive score is tied to the source by that capacity, one with a
    negative score to the sink; ``edges`` are (node, node, capacity), good both ways. Flow is
    raised along shortest paths, level by level, until no path is left.
    """
    left = list(scores)
    to, room, at = [], [], [[] for _ in scores]
    for a, b, capacity in edges:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        level = [0 if x > 0 else -1 for x in left]
        queue, reached = deque(i for i, x in enumerate(left) if x > 0), False
        while queue:
            i = queue.popleft()
            reached |= left[i] < 0
            for e in at[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * len(left)
        for start in [i for i, x in enumerate(left) if x > 0]:
            path, i = [], start
            while left[start] > 0:
                if left[i] < 0:
                    flow = min(left[start], -left[i], *(room[e] for e in path))
                    left[start] -= flow
                    left[i] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, i = [], start
                elif tried[i] < len(at[i]):
                    e = at[i][tried[i]]
                    if room[e] and level[to[e]] == level[i] + 1:
                        path.append(e)
                        i = to[e]
                    else:
                        tried[i] += 1
                elif path:
                    i = to[path.pop() ^ 1]
                    tried[i] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty for a null or empty page.

    Blocks are labelled together: each block's log odds of being main text tie
    it to one side, and edges between neighbours and between blocks with one parent make
    it dear to part them. The minimum cut is the cheapest labelling. Where no block is
    likelier than not to be main text, as on a page of a few words, all stay but
    boilerplate and links.
    """
    if not html:
        return ""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    parts = part_scores(page.elements, page.found)
    scores = [block_score(text, linked, parts[i]) for text, linked, i, _ in page.found]
    if not any(x > 0 for x in scores):
        return "\n".join(text for text, linked, i, _ in page.found if parts[i] >= 0 and 2 * linked <= len(text))
    edges, last = [(i, i + 1, NEXT) for i in range(len(scores) - 1)], {}
    for i, (_, _, _, parent) in enumerate(page.found):
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    return "\n".join(x[0] for x, kept in zip(page.found, source_side(scores, edges)) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Character references are decoded, white space within a block is one space, and
    blocks follow each other by a line feed. Null, empty and textless pages have an
    empty text. Other columns are ignored; rows that repeat give a row each.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
