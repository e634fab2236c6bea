"""The main text of web pages, found by a minimum cut.

A page is a sequence of text blocks. A linear classifier scores each block by
its surroundings (tags, class names, roles), links, and wording. The scores
become capacities from a source, for content, or to a sink, for boilerplate.
Neighbouring blocks are tied together, more tightly the closer they are in
the document tree, and so are a block and the next one of the same parent. The
minimum cut is the labelling that disagrees least with classifier and ties: it
keeps the one-word paragraph of an article and drops the long sentence in an
advert.
"""

from __future__ import annotations

import html
import re
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import map_batches

# Raw text runs to the end of the page if its element is never closed. Other elements without text are skipped only if
# they are closed before the next of their kind; an unclosed one is a tag like any other.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|textarea|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|select|button|object|canvas|math|audio|video)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?/][^>]*>|<[a-zA-Z][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-label|itemprop)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
_CONTAINERS = frozenset("html body div section article main nav header footer aside form ul ol dl table figure blockquote details fieldset menu dialog".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre hr address figcaption summary legend label option center".split())
# How much a surrounding element speaks for content (above zero) or boilerplate.
_TAG_SCORES = {"article": 3.0, "main": 2.0, "nav": -8.0, "footer": -7.0, "aside": -7.0, "form": -5.0, "header": -4.0, "menu": -8.0, "dialog": -7.0, "fieldset": -6.0}
_ROLE_SCORES = {"main": 2.0, "article": 3.0, "navigation": -8.0, "banner": -5.0, "contentinfo": -7.0, "complementary": -7.0, "search": -8.0, "dialog": -7.0,
                "alert": -7.0, "menu": -8.0, "form": -5.0, "note": -3.0}
_BAD_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|comments?|disqus|respond|repl(?:y|ies)|"
    r"side-?bar|menus?|nav(?:bar|igation)?|breadcrumbs?|foot(?:er)?|masthead|site-?header|header|share|sharing|social|related|recommend(?:ed|ations)?|newsletter|"
    r"subscribe|subscription|sign-?up|log-?in|pop-?up|modal|overlay|widget|toolbar|pagination|pager|search|tags|copyright|legal|disclaimer|teasers?|outbrain|taboola|"
    r"werbung|anzeigen?|kommentare?|seitenleiste|fu(?:ss|ß)zeile|kopfzeile|hinweise?|publicit[eé]s?|commentaires?|pied-de-page|barre-lat[eé]rale|"
    r"publicidad|anuncios?|comentarios?|pie-de-p[aá]gina|barra-lateral|avisos?)"
    r"(?=$|[\s_\d-])", re.IGNORECASE)
# Class names that tell what an element has, lacks or is filed under, not what it is.
_MODIFIERS = re.compile(r"(?:has|no|not|with|without|category|tag|type|format|status)[_-]", re.IGNORECASE)
# The score of an article or content container that also has a boilerplate name: a long paragraph without links outweighs it.
_DOUBTFUL = -1.0
_GOOD_NAMES = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main|body|text|articlebody)(?=$|[\s_-])", re.IGNORECASE)


def blocks(page: str) -> list[tuple[str, float, int, int]]:
    """Text, score, parent and depth of each text block; a positive score speaks for content."""
    found, stack, counter = [], [("", 0.0, 0)], 0  # open elements: tag, score so far, number
    text, linked, in_link, link_level, heading, at = [], 0, False, 0, False, 0

    def close():
        nonlocal linked
        joined = html.unescape("".join(text))
        plain = " ".join(joined.split())
        if plain:
            score = 0.4 + stack[-1][1] + min(2.0, len(plain) / 100) + 1.0 * heading - 4.0 * min(1.0, linked / len(plain)) - 2.0 * ("©" in plain)
            found.append((plain, score, stack[-1][2], len(stack)))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        piece = page[at:token.start()]
        at = token.end()
        if piece:
            text.append(piece)
            linked += len(piece) * in_link
        end, tag, attributes = (token[k] if token[4] else token[k + 3] for k in (3, 4, 5))
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link, link_level = not end, len(stack)
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            close()
            heading = tag == "h1" and not end
            if tag in _CONTAINERS:
                if end:
                    level = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                    if level:
                        del stack[level:]
                    # A link around blocks goes on after them; one that is never closed ends with its container.
                    in_link = in_link and len(stack) >= link_level
                else:
                    score = _TAG_SCORES.get(tag, 0.0)
                    if tag == "header" and any(s[0] in ("article", "main") for s in stack):
                        score = 0.0
                    named, content, hidden = 0.0, False, False
                    for name, value in _ATTRIBUTE.findall(attributes or ""):
                        name, value = name.lower(), value.strip("\"'")
                        if name == "role":
                            score += _ROLE_SCORES.get(value.lower(), 0.0)
                        elif name == "hidden":
                            hidden = True
                        elif tag not in ("html", "body"):
                            names = [n for n in value.split() if not _MODIFIERS.match(n)] if name == "class" else [value]
                            bad = [bool(_BAD_NAMES.search(n)) for n in names]
                            good = any(_GOOD_NAMES.search(n) and not b for n, b in zip(names, bad))
                            named += -7.0 if any(bad) else 1.5 if good else 0.0
                            content = content or good
                    if score > 0 or content and score == 0:
                        score = max(score + named, _DOUBTFUL)
                    else:
                        score += named
                    score -= 8.0 * hidden
                    counter += 1
                    # Support does not add up with depth; what speaks against a block does.
                    above = stack[-1][1]
                    stack.append((tag, above + score if score < 0 else max(above, score) if above >= 0 else above, counter))
    if at < len(page):
        text.append(page[at:])
    close()
    return found


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut.

    A node is tied to the source with its score if that is positive, else to
    the sink with its absolute value; ``ties`` are undirected edges. Maximum
    flow by shortest augmenting levels.
    """
    n = len(scores)
    excess = [max(0.0, s) for s in scores]
    room = [max(0.0, -s) for s in scores]
    edges: list[list[list]] = [[] for _ in range(n)]  # [to, capacity, reverse edge]
    for a, b, capacity in ties:
        there, back = [b, capacity, None], [a, capacity, None]
        there[2], back[2] = back, there
        edges[a].append(there), edges[b].append(back)
    tiny = 1e-9
    while True:
        level = [0 if e > tiny else -1 for e in excess]
        queue, reached = deque(i for i in range(n) if not level[i]), False
        while queue:
            node = queue.popleft()
            reached = reached or room[node] > tiny
            for to, capacity, _ in edges[node]:
                if capacity > tiny and level[to] < 0:
                    level[to] = level[node] + 1
                    queue.append(to)
        if not reached:
            return [lv >= 0 for lv in level]
        place = [0] * n
        for start in range(n):
            path, node = [], start
            while excess[start] > tiny and level[start] == 0:
                if room[node] > tiny:
                    flow = min([excess[start], room[node], *(e[1] for e in path)])
                    excess[start] -= flow
                    room[node] -= flow
                    for edge in path:
                        edge[1] -= flow
                        edge[2][1] += flow
                    path, node = [], start
                    continue
                while place[node] < len(edges[node]):
                    edge = edges[node][place[node]]
                    if edge[1] > tiny and level[edge[0]] == level[node] + 1:
                        break
                    place[node] += 1
                else:
                    if not path:
                        break
                    node = path.pop()[2][0]
                    place[node] += 1
                    continue
                path.append(edge)
                node = edge[0]


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by empty lines."""
    found = blocks(page or "")
    ties, last = [], {}
    for i, (_, _, parent, depth) in enumerate(found):
        if i:
            _, _, before, depth_before = found[i - 1]
            ties.append((i - 1, i, 1.5 if parent == before else 0.5 / (1 + abs(depth - depth_before))))
        if parent in last and last[parent] != i - 1:
            ties.append((last[parent], i, 1.0))
        last[parent] = i
    chosen = minimum_cut([f[1] for f in found], ties)
    return "\n\n".join(f[0] for f, keep in zip(found, chosen) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    The whole ``html`` is used; a null or empty page has the empty text.
    Character references are decoded and white space within a block becomes
    one space. Broken markup is read as far as it goes. Repeated rows are kept,
    other columns ignored, and an empty table gives no rows.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(p) for p in batch.column("html").to_pylist()]
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", F.col("html")), f"page_id {kind}, url string, text string, n_chars bigint", extract)
