"""The main text of web pages, by composite text density.

Every DOM node gets a density, its characters per tag, lowered where much of its text is
links. Article text lies where the densities of a node's children add up to most; the least
density on the way from that node up to the body is the threshold that other parts of the
page must reach to count as main text too.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never main text.
SKIPPED = set("head title script style noscript template nav header footer aside form button select textarea option iframe svg object canvas dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
MARKED = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|comments?|repl(y|ies)|disqus|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|header|footer|related|share|social|complementary|contentinfo)(?![a-z])"
)
#: Names that tell how an element is shown or what else the page has, not what the element is.
STATE = re.compile(r"(has|have|with|without|no|is|show|hide)[-_].*|.*[-_](open|opened|closed|enabled|disabled|on|off|active|inactive|visible|hidden)")
BLOCKS = set("address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag ends if it is still open inside the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
ENDS_P = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|</?[a-z][^>]*\Z|</?\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def marked(attributes: str) -> bool:
    """Whether a class, id or role among an element's attributes marks it as something else than main text."""
    names = (name for found in NAMES.findall(attributes) for name in found.lower().strip("\"'").split())
    return any(MARKED.search(name) and not STATE.fullmatch(name) for name in names)


def parse(page: str) -> tuple[list[int], list[str], list[bool], list[tuple[int, str]]]:
    """Parents, tags and skip marks of the page's nodes, and its text as (node, text) in order.

    Node 0 is the body. Text in skipped elements is left out.
    """
    parent, tag, skip, texts, stack, at = [-1], ["body"], [False], [], [0], 0
    for match in MARKUP.finditer(page):
        if match.start() > at and not skip[stack[-1]]:
            texts.append((stack[-1], page[at : match.start()]))
        at = match.end()
        closing, name, attributes = match[2], (match[3] or "").lower(), match[4]
        if not name or name in ("html", "body"):
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if tag[stack[depth]] == name:
                    del stack[depth:]
                    break
            continue
        ended, within = ({"p"}, BLOCKS - {"p"}) if name in ENDS_P else CLOSES.get(name, ((), ()))
        for depth in range(len(stack) - 1, 0, -1):
            if tag[stack[depth]] in ended:
                del stack[depth:]
                break
            if tag[stack[depth]] in within:
                break
        node = len(parent)
        parent.append(stack[-1])
        tag.append(name)
        skip.append(skip[stack[-1]] or name in SKIPPED or name not in ("article", "main") and marked(attributes or ""))
        if name not in VOID:
            stack.append(node)
        elif name == "br" and not skip[node]:
            texts.append((stack[-1], " "))
    if at < len(page) and not skip[stack[-1]]:
        texts.append((stack[-1], page[at:]))
    return parent, tag, skip, texts


def densities(parent: list[int], tag: list[str], skip: list[bool], texts: list[tuple[int, str]]) -> tuple[list[float], list[float]]:
    """Composite text density of every node, and the sum over its children."""
    n = len(parent)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    linked = [False] * n
    for i in range(1, n):
        linked[i] = linked[parent[i]] or tag[i] == "a"
    for node, text in texts:
        size = len(text.strip())
        chars[node] += size
        link_chars[node] += size * linked[node]
    for i in range(n - 1, 0, -1):
        if not skip[i]:
            for values, own in ((chars, 0), (tags, 1), (link_chars, 0), (link_tags, linked[i])):
                values[parent[i]] += values[i] + own
    density, sums = [0.0] * n, [0.0] * n
    share = link_chars[0] / max(1, chars[0])
    for i in range(n - 1, -1, -1):
        c, t, lc, lt = chars[i], max(1, tags[i]), max(1, link_chars[i]), max(1, link_tags[i])
        if c:
            base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + share * c + math.e)
            density[i] = c / t * max(0.0, math.log(max(1.0, c / lc * t / lt)) / base if base > 0 else 0.0)
        if i:
            sums[parent[i]] += density[i]
    return density, sums


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in order, one per line; empty if there is none.

    Character references are decoded, and white space inside a block becomes one space.
    """
    parent, tag, skip, texts = parse(page or "")
    density, sums = densities(parent, tag, skip, texts)
    # A node without elements in it has no sum; its own density stands for that.
    best = max(range(len(parent)), key=lambda i: (sums[i] or density[i] / 2, -i))
    threshold, node = density[best], best
    while parent[node] > 0:
        node = parent[node]
        threshold = min(threshold, density[node])
    chosen = [i == best or best == 0 for i in range(len(parent))]
    top = node
    for i in range(1, len(parent)):  # the article as a whole, and what else lies as dense right in the body
        chosen[i] |= chosen[parent[i]] or i == top or (parent[i] == 0 and density[i] >= threshold > 0 and sums[i] > 0)
    lines, line, last = [], [], None
    block = [0] * len(parent)
    for i in range(1, len(parent)):
        block[i] = i if tag[i] in BLOCKS else block[parent[i]]
    for node, text in texts:
        if chosen[node]:
            if block[node] != last:
                lines.append("".join(line))
                line, last = [], block[node]
            line.append(text)
            continue
        last = None
    lines.append("".join(line))
    return "\n".join(clean for part in lines if (clean := " ".join(html.unescape(part).split())))


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and text. Null html gives empty text."""
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))

    def texts(batches):
        for batch in batches:
            text = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, f"{kinds}, text string")
