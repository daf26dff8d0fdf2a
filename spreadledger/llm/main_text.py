"""The main text of web pages by minimum cuts.

A page becomes a row of text blocks. A linear classifier scores each as content or boilerplate; the
score is the capacity of its edge to one of two terminals. Neighbouring blocks, and blocks in the
same element, are tied together by further edges. The minimum cut separates content from the rest
where scores and ties are violated least.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.tables import column

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
VOID = frozenset(["hr"])
#: Elements that a new one of the same kind ends, since their end tags may be left out.
SELF_CLOSING = frozenset(["p", "li", "dt", "dd", "tr"])
#: Elements and roles by what they hold.
BOILERPLATE = frozenset("nav aside footer menu dialog".split())
#: Elements that often hold boilerplate, but may be wrapped around a whole page.
HINTS = frozenset(["form", "fieldset"])
ROLES = {
    "main": True, "article": True, "navigation": False, "banner": False, "contentinfo": False, "complementary": False,
    "search": False, "dialog": False, "alert": False, "menu": False, "menubar": False, "alertdialog": False,
}
#: Words in class names and ids of boilerplate, and of content.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disclaimer discussion disqus dropdown footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination paywall popup promo promotion recommended related replies respond "
    "share sharing sidebar signup sitemap skip social sponsor sponsored subscribe subscription tags teaser toolbar topbar "
    "widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

#: Weights of the classifier.
IN_CONTENT, IN_BOILERPLATE, IN_NOTHING, HIDDEN = 4.0, -12.0, -0.5, -20.0
#: For each form or boilerplate name around a block, times the share of the page's text outside of it.
HINTED = -10.0
PER_LINK_SHARE, PER_WORD, MOST_WORDS, SENTENCE = -4.0, 0.08, 25, 0.5
#: Capacities of the edges between blocks that follow one another, and that also share an element.
ADJACENT, SAME_ELEMENT = 0.3, 0.6

#: Elements whose content is no text of the page. The first ones hold no markup and end with the page at the latest.
RAW = frozenset("script style textarea title iframe noscript".split())
SKIPPED = RAW | frozenset("template select button svg object".split())

#: A comment, or a tag with its attributes. Quotes only count after an equals sign. Like in browsers, a tag
#: that never ends takes the rest of the page, which also keeps the search linear.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s/=>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    element: int
    score: float
    hints: tuple[int, ...] = ()


def main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` has the content blocks in page order, one to a line, with character references decoded
    and white space made single. It is empty for NULL or empty html and for pages without content.
    """
    return pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        column(html_column).cast("string").alias("html"),
    ).mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([extract(x.as_py() or "") for x in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), found], ["page_id", "url", "text"])


def extract(page: str) -> str:
    """The main text of one page."""
    blocks = page_blocks(page)
    keep = content_side([b.score for b in blocks], ties(blocks))
    return "\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def page_blocks(page: str) -> list[Block]:
    """Cut a page into blocks of text and score each."""
    blocks: list[Block] = []
    opened: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, IN_NOTHING, ())]
    held: Counter[int] = Counter()
    words: list[str] = []
    open_names: Counter[str] = Counter()
    unended: set[str] = set()
    n_elements = linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(words)).split()):
            _, element, place, hints = opened[-1]
            blocks.append(Block(text, element, place + _text_score(text, linked), hints))
            if place > IN_BOILERPLATE:
                # Element 0 is the page.
                held.update(dict.fromkeys((0, *hints), max(0, len(text) - linked)))
        words.clear()
        linked = 0

    while token := TOKEN.search(page, at):
        if token.start() > at:
            words.append(page[at : token.start()])
            linked += (token.start() - at) * (in_link > 0)
        at = token.end()
        if not (name := (token[2] or "").lower()):
            continue
        ending = bool(token[1])
        if name in SKIPPED and not ending:
            if name not in unended and not (name == "svg" and token[3].endswith("/")):
                at = _end_of(name, page, at, unended)
        elif name == "option" and not ending:
            at = end if (end := page.find("<", at)) >= 0 else len(page)
        elif name == "a":
            in_link = 0 if ending else 1
        elif name in ("br", "td", "th"):
            words.append(" ")
        elif name in BLOCKS:
            close()
            in_link = 0
            if open_names[name] and (ending or name in SELF_CLOSING and opened[-1][0] == name):
                closed = ""
                while closed != name:
                    closed = opened.pop()[0]
                    open_names[closed] -= 1
            if not ending and name not in VOID:
                n_elements += 1
                # Paragraphs and items count as blocks of the element around them.
                element = opened[-1][1] if name in SELF_CLOSING or name[0] == "h" and name[1:].isdigit() else n_elements
                place, hinted = _place(name, token[3], opened[-1][2])
                hints = () if place == IN_CONTENT and hinted is None else opened[-1][3]
                opened.append((name, element, place, (*hints, n_elements) if hinted else hints))
                open_names[name] += 1
    words.append(page[at:])
    close()
    for block in blocks:
        block.score += sum(HINTED * (1 - held[x] / max(1, held[0])) for x in block.hints)
    return blocks


def _end_of(name: str, page: str, at: int, unended: set[str]) -> int:
    """Where the end tag of a skipped element starts. Elements with markup inside are read on when they have none."""
    if end := re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at):
        return end.start()
    unended.add(name)
    return len(page) if name in RAW else at


def _place(name: str, attributes: str, around: float) -> tuple[float, bool | None]:
    """The part of the score that comes from the elements a block is in, and whether this one hints at
    boilerplate; None for the page's main element, in which hints from around it don't count."""
    if around == HIDDEN or name == "head":
        return HIDDEN, False
    named: set[str] = set()
    role = kind = None
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "role":
            kind = value.lower()
            role = ROLES.get(kind)
        elif key in ("class", "id"):
            named.update(x.lower() for x in NAME_WORDS.findall(value))
        elif key == "hidden" or key == "aria-hidden" and value == "true":
            return HIDDEN, False
        elif key == "style" and "display:none" in value.replace(" ", "").lower():
            return HIDDEN, False
    if name == "main" or kind == "main":
        return IN_CONTENT, None
    if around == IN_BOILERPLATE or role is False or name in BOILERPLATE or name == "header" and around != IN_CONTENT:
        return IN_BOILERPLATE, False
    if name in HINTS or kind == "form" or name not in ("html", "body", "article") and named & BOILERPLATE_NAMES:
        return around, True
    return IN_CONTENT if role or name == "article" or named & CONTENT_NAMES and name != "body" else around, False


def _text_score(text: str, linked: int) -> float:
    n_words = text.count(" ") + 1
    share = min(1.0, linked / len(text))
    return PER_LINK_SHARE * share + PER_WORD * min(n_words, MOST_WORDS) + SENTENCE * (text[-1] in ".!?…\"”»")


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between each block and the next one, and the next one in the same element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.element in last:
            edges.append((last[block.element], i, SAME_ELEMENT))
        last[block.element] = i
    return edges


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink. The flow of a
    node with one or two ties is pushed on to its neighbours: what they can still send or take changes
    their scores, and what can pass through the node becomes a tie between them. That leaves the
    maximum flow as it is and takes the node away. Ties between blocks nest like the elements of a
    page and never cross, so there always is such a node, and the work grows with the page's length.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + capacity
    left, taken = list(scores), []
    waiting = [i for i, near in enumerate(room) if len(near) <= 2]
    done = [False] * len(scores)
    while waiting:
        node = waiting.pop()
        if done[node]:
            continue
        done[node] = True
        near = list(room[node].items())
        taken.append((node, near))
        for other, _ in near:
            del room[other][node]
        if len(near) == 1:
            ((a, to_a),) = near
            left[a] += min(max(left[node], -to_a), to_a)
        elif near:
            (a, to_a), (b, to_b) = near
            from_source, to_sink = max(left[node], 0.0), max(-left[node], 0.0)
            # The cheapest cut around the node when neither neighbour is content, both are, or one is.
            neither, both = min(to_sink + to_a + to_b, from_source), min(to_sink, from_source + to_a + to_b)
            only_a, only_b = min(to_sink + to_b, from_source + to_a), min(to_sink + to_a, from_source + to_b)
            left[a] += (neither + only_b - only_a - both) / 2
            left[b] += (neither + only_a - only_b - both) / 2
            if (through := (only_a + only_b - neither - both) / 2) > 0:
                room[a][b] = room[b][a] = room[a].get(b, 0.0) + through
        waiting += [other for other, _ in near if len(room[other]) <= 2]
    if len(taken) < len(scores):
        raise ValueError("The ties cross one another")
    side = [False] * len(scores)
    for node, near in reversed(taken):
        side[node] = left[node] + sum(capacity if side[other] else -capacity for other, capacity in near) > 1e-9
    return side
