"""Main-text extraction with a tree-structured graphical model of the page.

Each element and each text of a page's tree is content or not.  A parent-child
potential says how often a content parent has content children, and a node
potential how well the node's tag, names and text fit either state.  Passing
messages from the leaves up and from the root down (sum-product) gives every
text's exact marginal probability of being content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = frozenset("""html head body address article aside blockquote button center dd details dialog dir div dl dt embed fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr iframe label legend li main map menu nav ol option p pre
search section summary table tbody td textarea tfoot th thead title tr ul xmp""".split())
VOID = frozenset("hr embed area base col img input link meta source track wbr br param".split())
#: Elements of their own that stand within a line and don't end it.
WITHIN = frozenset("annotation annotation-xml audio canvas noscript object select svg template video".split())
#: Their content has no elements and is never text of the page.
RAW = frozenset("script style textarea title iframe noframes".split())
#: An opening tag of the key ends an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A quote opens a value only after an equals sign; elsewhere it is part of the tag like any other character.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|(?P<cdata><!\[CDATA\[)|<[!?][^>]*(?:>|\Z)
                       |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden""", re.I)
KEEP = re.compile(r"\bdata-content\b")
OTHER = re.compile(r"\bdata-other\b")
SPLIT = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")
LANDMARKS = frozenset("article main body header footer nav aside form section".split())


@dataclass
class Node:
    parent: int
    tag: str
    features: tuple[str, ...]
    text: str | None = None
    label: bool = False
    linked: int = 0  # characters in links, of ``size`` in all
    size: int = 0
    line: int = 0  # texts with the same one stand on one line
    closed: bool = False


def _element(tag: str, attrs: str, landmark: str) -> tuple[str, ...]:
    names = {w.lower() for m in NAMES.finditer(attrs) for w in SPLIT.split(m[1]) if len(w) > 1}
    return (f"in {landmark} {tag}", *(f"name {n}" for n in sorted(names)), *(["hidden"] if HIDDEN.search(attrs) else []))


def parse(page: str | None) -> list[Node]:
    """Nodes in page order, parents first: block elements, and as leaves the texts between their tags.

    Inline tags only add to a text's share of links.  Texts around an element
    that stands within a line have the same line.  Tags that don't match are
    closed as browsers do it, roughly; an unclosed comment or tag runs to the
    end.  An unclosed video or the like holds nothing: what follows it belongs to its parent.
    """
    page = page or ""
    nodes = [Node(-1, "root", ("root",))]
    stack, marks, links = [0], ["body"], 0
    text, linked, at, line, lines = [], 0, 0, 0, count(1)
    opened: Counter[str] = Counter()  # open elements by tag, so that a stray end tag costs nothing
    absent: set[str] = set()  # ends that the rest of the page doesn't have

    def flush(ends_line: bool = True) -> None:
        nonlocal linked, line
        raw = "".join(text)
        if words := " ".join(raw.split()):
            spaced = " " * raw[0].isspace() + words + " " * raw[-1].isspace()
            nodes.append(Node(stack[-1], "text", (), spaced, nodes[stack[-1]].label, linked, len(words), line))
        text[:] = [] if words or ends_line or not raw else [" "]
        if words or ends_line:
            linked = 0
        if ends_line:
            line = next(lines)

    def leave(tag: str) -> Node | None:
        """End the innermost open element of this tag, and all that are open in it."""
        found = None
        while opened[tag] and (found is None or found.tag != tag):
            found = drop()
        if found:
            found.closed = True
        return found

    def drop() -> Node:
        marks.pop()
        last = nodes[stack.pop()]
        opened[last.tag] -= 1
        return last

    def ending(end: str) -> re.Match | None:
        """Where the rest of the page next has this pattern."""
        found = None if end in absent else re.compile(end, re.I).search(page, at)
        if not found:
            absent.add(end)
        return found

    def enter(tag: str, attrs: str) -> None:
        label = (nodes[stack[-1]].label or bool(KEEP.search(attrs))) and not OTHER.search(attrs)
        nodes.append(Node(stack[-1], tag, _element(tag, attrs, marks[-1]), label=label, line=line))
        if tag not in VOID:
            stack.append(len(nodes) - 1)
            opened[tag] += 1
            marks.append(tag if tag in LANDMARKS else marks[-1])

    def add(raw: str) -> None:
        nonlocal linked
        text.append(words := html.unescape(raw))
        linked += len(words) * (links > 0)

    while m := TOKEN.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if m["cdata"]:
            end = ending(r"\]\]>") or re.compile(r">|\Z").search(page, at)
            if end[0] == "]]>":
                add(page[at : end.start()])
            at = end.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        empty = m["attrs"].endswith("/")
        if not m["end"] and tag in RAW:
            if not (empty and opened["svg"]):
                close = ending(rf"</{tag}\s*>")
                at = close.end() if close else at if empty else len(page)
            continue
        if tag in WITHIN:
            if m["end"] and opened[tag]:
                flush(ends_line=False)
                line = leave(tag).line
            elif not m["end"] and not (empty and tag == "svg"):
                flush(ends_line=False)
                enter(tag, m["attrs"])
            continue
        if tag == "a":
            links = 0 if m["end"] else 1
        if tag in ("br", "text"):  # the latter is a label in a drawing
            text.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if m["end"]:
            leave(tag)
            links = 0
            continue
        if tag == "xmp" and (close := ending(r"</xmp\s*>")):  # shows its markup as it stands
            text.append(page[at : close.start()])
            flush()
            at = close.end()
            continue
        while len(stack) > 1 and (nodes[stack[-1]].tag == "p" or nodes[stack[-1]].tag in CLOSES.get(tag, ())):
            drop()
        enter(tag, m["attrs"])
    add(page[at:])
    flush()
    sizes: Counter[tuple[int, int]] = Counter()
    for n in nodes[1:]:
        if (parent := nodes[n.parent]).tag in WITHIN and not parent.closed:
            n.parent = parent.parent
        if n.text is not None:
            sizes[n.parent, n.line] += n.size
    for n in nodes:
        if n.text is not None:
            n.features = f"size {min(5, sizes[n.parent, n.line] // 40)}", f"within {nodes[n.parent].tag}"
    for n in reversed(nodes):  # children stand after their parents
        if n.parent >= 0:
            nodes[n.parent].linked += n.linked
            nodes[n.parent].size += n.size
            n.features = f"{n.features[0]}, links {round(3 * n.linked / max(1, n.size))}", *n.features[1:]
        if n.tag in WITHIN and not n.size:  # an icon says nothing about its surroundings
            n.features = ()
    return nodes


@dataclass
class PageModel:
    """Potentials: of a child's state given its parent's, and of each feature under either state."""

    step: list[list[float]]
    fit: dict[str, tuple[float, float]]


def train(pages: list[str], prior: float = 0.5) -> PageModel:
    """Fit the potentials to pages whose content elements carry the attribute data-content.

    Elements with data-other in them are not content.  An element is content if
    a text below it is; counts are smoothed by prior.
    """
    step, seen, total = [[prior, prior], [prior, prior]], (Counter(), Counter()), [0, 0]
    for page in pages:
        nodes = parse(page)
        state = [n.text is not None and n.label for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            state[nodes[i].parent] |= state[i]
        for n, s in zip(nodes[1:], state[1:], strict=True):
            step[state[n.parent]][s] += 1
            total[s] += 1
            seen[s].update(n.features)
    fit = {"root": (prior / (len(pages) + 2 * prior), (len(pages) + prior) / (len(pages) + 2 * prior))}  # pages have content
    fit |= {f: tuple((seen[s][f] + prior) / (total[s] + 2 * prior) for s in (0, 1)) for f in seen[0] | seen[1]}
    return PageModel([[a / (a + b), b / (a + b)] for a, b in step], fit)


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """Each node's probability of being content, by one pass of messages up the tree and one down."""
    (t00, t01), (t10, t11) = model.step
    up = []
    for n in nodes:
        no = yes = 1.0
        for f in n.features:
            a, b = model.fit.get(f, (1.0, 1.0))
            no, yes = no * a, yes * b
        up.append([no / (no + yes), yes / (no + yes)])
    sent = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        no, yes = up[i]
        a, b = t00 * no + t01 * yes, t10 * no + t11 * yes
        sent[i] = a, b
        p = up[nodes[i].parent]
        a, b = p[0] * a, p[1] * b
        p[0], p[1] = a / (a + b), b / (a + b)
    belief = [tuple(up[0])]
    for i in range(1, len(nodes)):
        a, b = belief[nodes[i].parent]
        a, b = a / max(sent[i][0], 1e-300), b / max(sent[i][1], 1e-300)  # what the parent knows without this child
        no, yes = up[i][0] * (a * t00 + b * t10), up[i][1] * (a * t01 + b * t11)
        belief.append((no / (no + yes), yes / (no + yes)))
    return [b for _, b in belief]


def main_text(page: str | None, model: PageModel) -> str:
    nodes = parse(page)
    kept = (n for n, p in zip(nodes, marginals(nodes, model), strict=True) if n.text is not None and p > 0.5)
    return "\n".join(" ".join("".join(n.text for n in line).split()) for _, line in groupby(kept, key=lambda n: n.line))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    text has the content blocks in page order, one a line, white space within a
    block as one space, character references decoded.  It is empty for a null
    or empty page and where nothing is content.  Whole pages are read.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [main_text(page, model) for page in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": text, "n_chars": [len(t) for t in text]})

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
