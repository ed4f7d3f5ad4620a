"""The main text of web pages.

A page is cut into blocks of text.  Each block gets a cost for calling it content and one for calling it boilerplate, from
its elements, its links and its length; calling neighbours differently costs something too, the more the closer they lie
in the document tree.  The labelling of least total cost is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose contents are never text to read.  The head is none of them: it may lack its end tag, and all it can hold is
#: hidden or empty by itself.
HIDDEN = "script|style|noscript|template|title|svg|annotation-xml|annotation|iframe|object|textarea|canvas|audio|video"
#: Controls, hidden too.  Without their end tag they end where the next of these blocks starts.
CONTROLS, TEXT_BLOCKS = "select|button", "p|h[1-6]|article|section|main|ul|ol|dl|table|blockquote|pre|figure"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<({CONTROLS})\b[^>]*(?<!/)>.*?(?:</\2\s*>|(?=<(?:{TEXT_BLOCKS})\b)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)""", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr q ruby s samp "
             "small span strike strong sub sup time tt u var wbr "
             # Formulas.
             "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup munder mover munderover mmultiscripts mprescripts "
             "mtable mtr mtd mspace mstyle mpadded mphantom menclose merror".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that hold boilerplate or the article.
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
ARTICLE_TAGS = {"article", "main"}
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie cookies disclaimer "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar widget widgets".split())
ARTICLE_WORDS = set("article articlebody content entry main post story".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Costs: of leaving the label that an element asks for, and of a change of label between neighbours.
FIRM, LIKELY, ADJACENT, SAME_PARENT = 12.0, 3.0, 0.5, 1.0
#: Cost of keeping a block that stands within boilerplate by its class, id or role: long sentences amid the article outweigh it.
NAMED = 3.5
#: Where a page's text stands is seen from blocks of so many unlinked characters, once they hold so many or this share of all.
LONG, ENOUGH, SHARE = 80, 300, 0.1


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    lean: float  # what the elements around say: above 0 for the article, below 0 for boilerplate
    parent: int  # the block-level element that holds it
    named: int = 0  # elements around that have a boilerplate word in class, id or role


def leaning(tag: str, attributes: str, inside_article: bool) -> tuple[float, bool]:
    """What an element says of its contents, and whether its class, id or role names boilerplate."""
    words = {w.lower() for m in ATTRIBUTE.finditer(attributes or "") for w in WORD.findall(m[2] or m[3] or m[4] or "")}
    if tag in BOILERPLATE_TAGS or (tag == "header" and not inside_article):
        return -FIRM, False
    if tag in ARTICLE_TAGS:
        # Comments and teasers can be article elements too.
        return FIRM / 2 if words & BOILERPLATE_WORDS else FIRM, False
    if words & BOILERPLATE_WORDS and tag not in ("html", "head", "body"):
        return 0.0, True
    return LIKELY if words & ARTICLE_WORDS else 0.0, False


def weigh_names(page: list[Block]) -> None:
    """Let boilerplate words count against the blocks that stand within more of them than the page's text does.

    Wrappers are named after what they hold beside the article ("has-sidebar"), so words around all of the text say nothing.
    """
    texts = [b for b in page if b.lean >= FIRM] or [b for b in page if b.lean > -FIRM]
    texts = [b for b in texts if len(b.text) - b.linked >= LONG] or texts
    enough, so_far, usual = min(ENOUGH, SHARE * sum(len(b.text) for b in texts)), 0, 0
    for b in sorted(texts, key=lambda b: b.named):
        usual = b.named
        so_far += len(b.text)
        if so_far >= enough:
            break
    for b in page:
        if b.named > usual and b.lean > -FIRM:
            b.lean = -NAMED


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, with white space made single spaces and character references decoded."""
    out: list[Block] = []
    # Of the open elements: tag, leaning, number of the block-level one that holds its text, how many up to there are named as
    # boilerplate, and where in the stack that block-level one is.
    stack: list[tuple[str, float, int, int, int]] = [("", 0.0, 0, 0, 0)]
    still_open: Counter[str] = Counter()
    text: list[str] = []
    linked = at = made = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        if words := " ".join(html.unescape("".join(text)).split()):
            _, lean, holder, named, _ = stack[-1]
            out.append(Block(words, linked, lean, holder, named))
        text.clear()
        linked = 0

    def close_from(k: int) -> None:
        still_open.subtract(tag for tag, *_ in stack[k:])
        del stack[k:]

    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        if tag == "br":
            text.append(" ")
        if tag not in INLINE and tag != "br":
            close_block()
        if m["end"]:
            if still_open[tag] > 0:
                close_from(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
        elif tag not in VOID and not m["attributes"].endswith("/"):
            holder = stack[-1][4]
            if tag not in INLINE and stack[holder][0] in CLOSED_BY.get(tag, {"p"}):
                # An element that ends without its end tag takes the inline elements left open in it along.
                close_from(holder)
            made += 1
            _, around, block, names, holder = stack[-1]
            own, named = leaning(tag, m["attributes"], around > 0)
            # Boilerplate within an article stays boilerplate, and so does all that boilerplate holds.
            lean = around if around <= -FIRM or not own else own
            stack.append((tag, lean, block, names + named, holder) if tag in INLINE else (tag, lean, made, names + named, len(stack)))
            still_open[tag] += 1
    text.append(page[at:])
    close_block()
    weigh_names(out)
    return out


def costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    links = min(1.0, block.linked / len(block.text))
    sentence = block.text[-1:] in ".!?:;\"'”»…"
    score = block.lean + 0.4 + min(2.0, len(block.text) / 100) + 0.5 * sentence - 4.0 * links
    return max(0.0, score), max(0.0, -score)


def content(page: list[Block]) -> list[bool]:
    """Which blocks are content, by minimum cut."""
    # Blocks of one parent, in a row and with the same leaning, take the same label: they are one node.
    nodes: list[list[float]] = []
    of, last = [], None
    for block in page:
        keep, drop = costs(block)
        kind = (block.parent if drop else block.lean, keep >= drop)
        if kind != last:
            nodes.append([0.0, 0.0])
            last = kind
        nodes[-1][0] += keep
        nodes[-1][1] += drop
        of.append(len(nodes) - 1)
    edges: dict[tuple[int, int], float] = {}
    seen: dict[int, int] = {}
    for k, block, before in zip(of, page, [0, *of]):
        for other, cost in ((before, ADJACENT), (seen.get(block.parent, k), SAME_PARENT)):
            if 0 <= other < k:
                edges[other, k] = edges.get((other, k), 0.0) + cost
        seen[block.parent] = k
    kept = source_side(nodes, edges)
    return [kept[k] for k in of]


def source_side(nodes: list[list[float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Nodes on the source's side of a minimum cut; a node's numbers are its capacities from the source and to the sink."""
    spare = [a - b for a, b in nodes]  # the flow source - node - sink is taken at once
    near: list[dict[int, float]] = [{} for _ in nodes]
    for (a, b), c in edges.items():
        near[a][b] = near[b][a] = c

    def search(starts: list[int]) -> tuple[dict[int, int], int]:
        came = {k: k for k in starts}
        queue = deque(starts)
        while queue:
            k = queue.popleft()
            if spare[k] < 0:
                return came, k
            for other, room in near[k].items():
                if room > 1e-9 and other not in came:
                    came[other] = k
                    queue.append(other)
        return came, -1

    open_ = deque(k for k, s in enumerate(spare) if s > 0)
    while open_:
        came, end = search([open_[0]])
        if end < 0:
            open_.popleft()  # whatever this node reaches stays on its side
            continue
        path, k = [], end
        while came[k] != k:
            path.append((came[k], k))
            k = came[k]
        flow = min([spare[k], -spare[end], *(near[a][b] for a, b in path)])
        spare[k] -= flow
        spare[end] += flow
        for a, b in path:
            near[a][b] -= flow
            near[b][a] += flow
        if spare[k] <= 1e-9:
            spare[k] = 0.0
            open_.popleft()
        if -spare[end] <= 1e-9:
            spare[end] = 0.0
    reached, _ = search([k for k, s in enumerate(spare) if s > 0])
    # Without a leaning either way, a node that cannot reach the sink is kept.
    back = {k for k, s in enumerate(spare) if s < 0}
    queue = deque(back)
    while queue:
        k = queue.popleft()
        for other in near[k]:
            if near[other][k] > 1e-9 and other not in back:
                back.add(other)
                queue.append(other)
    return [k in reached or k not in back for k in range(len(nodes))]


def main_text(page: str) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, keep in zip(found, content(found)) if keep)


def extract(column: Column | str) -> Column:
    """The main text of a column of pages: one line per block.  NULL, empty and text-free pages give an empty text."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p or "") for p in pages], dtype=object)

    return texts.asNondeterministic()(column)
