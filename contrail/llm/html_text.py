"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. For each block a classifier gives the cost of
calling it content and of calling it boilerplate; these costs are the capacities
of its edges to the two terminals of a flow network. Neighbouring blocks, and more so those close to
each other in the page's tree, are joined by edges that cost their weight when the two get different labels.
The minimum cut is the cheapest labelling, and maximum flow finds it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Markup, or text up to the next markup. Elements whose content isn't shown as text are taken whole; a self-closed svg has none.
# A formula's annotations repeat it in another notation.
# A quote starts a value right after an equals sign only; elsewhere it is a character like any other.
VALUE = r"\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*"
ATTRIBUTES = rf"(?:[^>=]|=\s*(?:{VALUE})?)*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>script|style|template|noscript|iframe|svg|annotation|annotation-xml|textarea|select|object)(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^>]*>"
    r"|(?P<text><?[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(rf"([^\s=/]+)\s*=\s*({VALUE})")
NAMING = frozenset(("class", "id", "role"))
WORD = re.compile(r"[a-z]+")

FORMULA = frozenset(
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup "
    "msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
) | FORMULA
# An open paragraph ends where one of these starts.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
GROUPS = frozenset("dl ol table ul".split())
# Parts of running text: what stands around them, not they themselves, tells which blocks belong together.
PARTS = GROUPS | frozenset("blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre tbody td tfoot th thead tr".split())
# What an element ends that was left open: the elements of its kind, up to the one that holds them all.
ENDS = {
    **dict.fromkeys(("li",), (frozenset(("li",)), frozenset(("ul", "ol", "menu")))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), frozenset(("tr", "table")))),
    **dict.fromkeys(("tr",), (frozenset(("tr",)), frozenset(("table", "tbody", "thead", "tfoot")))),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(("tbody", "thead", "tfoot", "caption")), frozenset(("table",)))),
    **dict.fromkeys(ENDS_PARAGRAPH, (frozenset(("p",)), frozenset())),
}
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer head menu nav title".split())
FIELDS = frozenset("input select textarea".split())
# A form with fewer words than this for each field is there to be filled in. Some sites put the whole page into a form.
WORDS_PER_FIELD = 25
CONTENT_TAGS = frozenset(("article", "main"))
# Names in class, id and role attributes that mark boilerplate: menus, adverts, notices, side matter and reader comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer discussion disqus dialog footer form gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "outbrain pager pagination popup privacy promo promotion recommended related replies reply respond share sharing sidebar signup "
    "skip social sponsor sponsored subscribe taboola toolbar widget".split()
)
# Words that may stand beside these in a name: "site-footer" is a footer, but "has-sidebar" says how a page is laid out and "tag-privacy" what it is about.
PLACE_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container global icons inner item items link links list main outer page posts primary "
    "secondary section site stories top wrap wrapper".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# The classifier: log-odds for content are a weighted sum of what is known about a block.
BIAS, PER_WORD, WORDS_UP_TO, IN_CONTENT, IN_BOILERPLATE, NAMED, LINKED, LINKED_HEADING, SENTENCE, HEADING = -1.0, 0.12, 50, 4.0, -12.0, -8.0, -3.0, -1.0, 0.8, 0.7
# Edge weights: neighbours in page order, and more for each close relation in the tree.
ADJACENT, SAME_PARENT = 0.4, 1.2
# A page's only first-level heading may stand in the header above the text. It goes with the text that follows,
# by an edge that outweighs what the header says about it.
IN_HEADER, TITLE = -3.0, 5.0


@dataclass
class Block:
    """A stretch of text without a block boundary in it."""

    text: str
    linked: int
    parents: tuple[int, ...]  # the element it stands in, and the one around a div that is its own
    group: int  # the list or table it belongs to, or 0
    boilerplate: bool
    named: int  # elements around it whose names mark boilerplate
    content: bool
    heading: bool
    title: bool  # a first-level heading
    header: int  # the page header it stands in, or 0
    form: int  # the form it stands in, or 0


@dataclass(slots=True)
class Element:
    """An open element, with what it and those around it say about the text in it."""

    tag: str = ""
    number: int = 0
    boilerplate: bool = False
    named: int = 0
    content: bool = False
    heading: bool = False
    title: bool = False
    linked: bool = False
    header: int = 0
    form: int = 0
    group: int = 0
    block: str = ""  # the tag of the innermost element that isn't inline
    # Number and `named` of the two innermost elements that aren't parts of running text.
    places: tuple[tuple[int, int], tuple[int, int]] = ((0, 0), (0, 0))


def _marks_boilerplate(name: str, tag: str) -> bool:
    words = set(WORD.findall(name))
    if tag == "form":
        words.discard("form")
    return not words.isdisjoint(BOILERPLATE_NAMES) and words <= BOILERPLATE_NAMES | PLACE_NAMES


def _inside(above: Element, tag: str, number: int, attributes: str) -> Element:
    """The element that opens with this tag inside another one."""
    pairs = ATTRIBUTE.findall(attributes) if "=" in attributes else []
    names = [n for key, value in pairs if key.lower() in NAMING for n in value.strip("\"'").lower().split()]
    named = above.named + (tag not in ("html", "body") and tag not in CONTENT_TAGS and any(_marks_boilerplate(n, tag) for n in names))
    inline = tag in INLINE
    # An article's own header holds its title; a page's header holds the site's.
    header = number if tag == "header" and not above.content else above.header
    return Element(
        tag, number, above.boilerplate or tag in BOILERPLATE_TAGS, named,
        above.content or tag in CONTENT_TAGS or any(not CONTENT_NAMES.isdisjoint(WORD.findall(n)) for n in names),
        above.heading or (len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()), above.title or tag == "h1", above.linked or tag == "a",
        # An article inside a form isn't there to be filled in.
        header, 0 if tag in CONTENT_TAGS else number if tag == "form" else above.form, number if tag in GROUPS else above.group, above.block if inline else tag,
        above.places if inline or tag in PARTS else (above.places[1], (number, named)),
    )


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space collapsed."""
    found: list[Block] = []
    stack = [Element()]
    is_open: Counter[str] = Counter()
    pieces: list[str] = []
    fields: Counter[int] = Counter()
    linked = number = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            at = stack[-1]
            outer, inner = at.places
            # A div may be a paragraph of what is around it, unless its name sets it apart.
            own = at.block == "div" and inner[1] == outer[1]
            parents = (outer[0], inner[0]) if own else (inner[0],)
            found.append(Block(text, linked, parents, at.group, at.boilerplate, at.named, at.content, at.heading, at.title, at.header, at.form))
        pieces.clear()
        linked = 0

    def close(tags: frozenset[str], within: frozenset[str], inline: bool = False) -> None:
        """End the innermost open element of these tags, unless one that holds them, or for an inline one a block, is open inside it."""
        if any(is_open[t] for t in tags):
            for at in range(len(stack) - 1, 0, -1):
                tag = stack[at].tag
                if tag in tags:
                    is_open.subtract(e.tag for e in stack[at:])
                    del stack[at:]
                if tag in tags or tag in within or (inline and tag not in INLINE):
                    return

    for token in TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text is not None:
            text = unescape(text)
            pieces.append(text)
            if stack[-1].linked:
                linked += len(text)
        elif tag is not None:
            tag = tag.lower()
            if tag not in INLINE:
                end_block()
            elif tag in ("br", "mtd", "mspace"):
                pieces.append(" ")
            attributes = token["attributes"]
            if token["close"]:
                close(frozenset((tag,)), frozenset(), tag in INLINE)
                continue
            if tag in FIELDS and "hidden" not in attributes.lower():
                fields[stack[-1].form] += 1
            if tag not in VOID and not (tag in FORMULA and attributes.endswith("/")):
                if tag in ENDS:
                    # A paragraph ends at the next block unless another block is open inside it.
                    close(*ENDS[tag], inline=tag in ENDS_PARAGRAPH)
                number += 1
                stack.append(_inside(stack[-1], tag, number, attributes))
                is_open[tag] += 1
        elif token["raw"] and token["raw"].lower() in FIELDS:
            fields[stack[-1].form] += 1
    end_block()
    words: Counter[int] = Counter()
    for block in found:
        words[block.form] += block.text.count(" ") + 1
    for block in found:
        block.boilerplate |= block.form > 0 and words[block.form] < WORDS_PER_FIELD * max(1, fields[block.form])
    return found


def _plain_words(block: Block) -> float:
    """About how many words of a block are outside links."""
    return (block.text.count(" ") + 1) * (1 - min(1.0, block.linked / len(block.text)))


def log_odds(block: Block, group_words: float = 0.0) -> float:
    """The classifier's log-odds that a block is content.

    Items and cells are short, so what isn't linked in them counts with the group_words of their whole list or table.
    """
    linked = min(1.0, block.linked / len(block.text))
    words = max(block.text.count(" ") + 1, group_words * (1 - linked))
    return (
        BIAS + PER_WORD * min(words, WORDS_UP_TO) + IN_CONTENT * block.content + IN_BOILERPLATE * (block.boilerplate or block.header > 0) + NAMED * block.named
        + (LINKED_HEADING if block.heading else LINKED) * linked + SENTENCE * (block.text[-1] in ".!?…。") + HEADING * block.heading
    )


def minimum_cut(content: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks lie on the content side of the minimum cut.

    content holds each block's log-odds: a positive value is the capacity from the source, the cost
    of calling the block boilerplate, and a negative one that to the sink. edges are undirected.

    A block whose log-odds outweigh all its edges keeps its own label in a minimum cut. Its edges then become log-odds of its
    neighbours, which may settle them in turn. Few blocks are left for the flow on most pages.
    """
    odds, near = list(content), [{} for _ in content]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    pull = [sum(n.values()) for n in near]
    label: list[bool | None] = [None] * len(odds)
    queue = deque(range(len(odds)))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(odds[a]) > pull[a] + 1e-9:
            label[a] = odds[a] > 0
            for b, weight in near[a].items():
                if label[b] is None:
                    odds[b] += weight if label[a] else -weight
                    pull[b] -= weight
                    queue.append(b)
    left = [i for i, known in enumerate(label) if known is None]
    place = {i: at for at, i in enumerate(left)}
    arcs = [(place[a], place[b], w) for a in left for b, w in near[a].items() if a < b and b in place]
    for i, keep in zip(left, _content_side([odds[i] for i in left], arcs)):
        label[i] = keep
    return [bool(keep) for keep in label]


def _content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The same by maximum flow: blocking flows along the shortest ways from blocks with supply to blocks with demand."""
    out: list[list[int]] = [[] for _ in odds]
    ends, room = [], []
    for a, b, weight in edges:  # arcs 2i and 2i + 1 are each other's way back
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += (b, a)
        room += (weight, weight)
    supply, demand = [max(0.0, c) for c in odds], [max(0.0, -c) for c in odds]
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue, found = deque(i for i, at in enumerate(level) if not at), False
        while queue:
            a = queue.popleft()
            found |= demand[a] > 1e-9
            for arc in out[a]:
                if room[arc] > 1e-9 and level[ends[arc]] < 0:
                    level[ends[arc]] = level[a] + 1
                    queue.append(ends[arc])
        if not found:
            return [at >= 0 for at in level]
        following = [0] * len(odds)  # the arc of each block that is tried next
        for start in range(len(odds)):
            path, a = [], start
            while supply[start] > 1e-9:
                if demand[a] > 1e-9:
                    flow = min(supply[start], demand[a], *(room[arc] for arc in path))
                    supply[start] -= flow
                    demand[a] -= flow
                    for arc in path:
                        room[arc] -= flow
                        room[arc ^ 1] += flow
                    path, a = [], start
                elif following[a] < len(out[a]):
                    arc = out[a][following[a]]
                    if room[arc] > 1e-9 and level[ends[arc]] == level[a] + 1:
                        path.append(arc)
                        a = ends[arc]
                    else:
                        following[a] += 1
                elif path:
                    a = ends[path.pop() ^ 1]
                    following[a] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = blocks_of(html)
    edges, last_child, group_words = [], {}, Counter()
    titles = [i for i, b in enumerate(blocks) if b.title and not b.boilerplate and not b.named]
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        near = {last_child[p] for p in block.parents if p in last_child}
        edges.extend((other, i, SAME_PARENT) for other in near)
        last_child.update(dict.fromkeys(block.parents, i))
        if block.group:
            group_words[block.group] += _plain_words(block)
    odds = [log_odds(b, group_words[b.group]) for b in blocks]
    if len(titles) == 1 and blocks[titles[0]].header and not blocks[titles[0]].linked:
        title, header = titles[0], blocks[titles[0]].header
        below = next((i for i in range(title + 1, len(blocks)) if blocks[i].header != header), None)
        if below is not None:
            odds[title] += IN_HEADER - IN_BOILERPLATE
            edges.append((title, below, TITLE))
    kept = minimum_cut(odds, edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html).

    text is the page's main text, empty if it has none; a null html counts as empty.
    """
    columns = pages.select("page_id", "url", "html")
    kind = columns.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column("html")], type=pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return columns.mapInArrow(run, f"page_id {kind}, url string, text string")
