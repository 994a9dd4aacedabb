"""Main text of web pages by comparing each page with the one at the nearest URL of its host.

Pages of a host are put in order of their URL path; neighbours are built from the same template. The
text lines of two neighbours are aligned by their longest common subsequence, and lines they share are
the template's: menus, notices, footers. They are deleted, except within an ``article`` or ``main``
element, where a shared line is a quotation and not furniture. Parts whose markup names them as no text
(scripts, forms, adverts, reader comments ...) go in any case, as these may differ from page to page, but
never an ``article`` or ``main`` element or what is wrapped around it.

A null html gives an empty text. Pages without a URL or content, and the only page of a host, have no neighbour;
repeated rows are each returned. Two neighbours without such elements that share most of their text are
copies of one article, or short articles in a large template. The first and the last page of the host tell:
what the one less like the page shares too is the template's. Without a further page, or if that would
leave nothing, nothing is deleted.
"""

from __future__ import annotations

import bisect
import html as entities
import re
from collections import Counter
from collections.abc import Container, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import neighbours

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("head nav header footer aside form button select dialog menu".split())
CONTENT = frozenset(("article", "main"))
# A heading's id is made from its words and does not say what the heading is for.
NEVER_BY_NAME = CONTENT | frozenset("html body h1 h2 h3 h4 h5 h6".split())
ATTRIBUTES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
COMMENTS = frozenset("comment comments comments-area comment-list replies".split())
NAMES = COMMENTS | frozenset(
    "ad ads advert adverts advertisement ad-banner ad-slot sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "complementary header site-header footer site-footer contentinfo cookie cookies cookie-banner cookie-notice notice consent popup modal "
    "newsletter subscribe share share-buttons social social-share related related-posts".split())
# What HTML ends without a closing tag: a paragraph before any of these, and an item before its next sibling.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CELLS = ("td", "th")
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr",), "td": CELLS, "th": CELLS}
LISTS = frozenset("ul ol menu dl select table".split())
TABLE = frozenset("table caption thead tbody tfoot tr td th".split())
COPY_SHARE = 0.8


def element_ends(tokens: Sequence[re.Match]) -> dict[int, int]:
    """For the token of each opening tag, the first token after its element."""
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()

    def end(names: Sequence[str], limits: Container[str], at: int, own: int = 0, inline: bool = False) -> None:
        """End the innermost open element of these names, unless a limit, or any block for ``inline``, is open within it."""
        if not any(count[n] for n in names):
            return
        for k in range(len(opened) - 1, -1, -1):
            if opened[k][0] in names:
                for n, i in opened[k:]:
                    ends[i] = at
                    count[n] -= 1
                ends[opened[k][1]] = at + own
                del opened[k:]
                return
            if opened[k][0] in limits or inline and opened[k][0] not in INLINE:
                return

    for i, token in enumerate(tokens):
        name = (token[3] or "").lower()
        if opened and opened[-1][0] == "head" and (name not in ("", "head", "base", "link", "meta") or token[0][0] != "<" and token[0].strip()):
            end(("head",), (), i, int(name == "head"))
        if not name:
            continue
        if token[2]:
            if name in INLINE:
                end((name,), (), i, 1, inline=True)
            else:
                end((name,), () if name in TABLE or name in ("body", "html") else TABLE, i, 1)
            continue
        if name in ENDS_PARAGRAPH:
            end(("p",), TABLE, i)
        if name in SIBLINGS:
            end(SIBLINGS[name], LISTS, i)
        if name not in VOID:
            opened.append((name, i))
            count[name] += 1
    return ends | {i: len(tokens) for _, i in opened}


def blocks(page: str | None) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, each with whether it lies in an ``article`` or ``main`` element."""
    tokens = list(TOKENS.finditer(page or ""))
    ends = element_ends(tokens)
    starts = {name: [i for i in ends if tokens[i][3].lower() == name] for name in CONTENT}
    for places in starts.values():
        places.sort()
    out: list[tuple[str, bool]] = []
    text: list[str] = []
    last, content_end = 0, 0

    def close() -> None:
        if text:
            line = " ".join(entities.unescape("".join(text)).split())
            if line:
                out.append((line, last < content_end))
            text.clear()

    def holds(i: int, name: str) -> bool:
        k = bisect.bisect_right(starts[name], i)
        return k < len(starts[name]) and starts[name][k] < ends[i]

    def dropped(i: int, name: str) -> bool:
        if name in FURNITURE:
            return not holds(i, "main") and not (name == "form" and holds(i, "article"))
        if name in NEVER_BY_NAME:
            return False
        names = {n for m in ATTRIBUTES.findall(tokens[i][4]) for n in "".join(m).lower().split()}
        if names.isdisjoint(NAMES) or holds(i, "main"):
            return False
        # Articles among the reader comments on an earlier article are comments.
        return not holds(i, "article") or not names.isdisjoint(COMMENTS) and starts["article"][0] < i

    i = 0
    while i < len(tokens):
        token, name = tokens[i], (tokens[i][3] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
                last = i
            i += 1
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            close()
        if i in ends:
            if dropped(i, name):
                i = ends[i]
                continue
            if name in CONTENT:
                content_end = max(content_end, ends[i])
        i += 1
    close()
    return out


def common_lines(a: Sequence[str], b: Sequence[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines with ``b``."""
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []  # smallest last position in b of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect.bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: Sequence[tuple[str, bool]], neighbour: Sequence[str], further: Sequence[Sequence[str]] = ()) -> str:
    """The page's blocks without the furniture it shares with its neighbour's blocks outside articles.

    ``further`` has such blocks of other pages of the host, to tell a copy from a page of the same template.
    """
    outside = [i for i, (_, inside) in enumerate(page) if not inside]
    lines = [page[i][0] for i in outside]

    def length(places: set[int]) -> int:
        return sum(len(lines[k]) for k in places)

    shared, whole = common_lines(lines, neighbour), sum(map(len, lines))
    if len(outside) == len(page) and length(shared) > COPY_SHARE * whole:
        shared &= min((common_lines(lines, other) for other in further), key=length, default=set())
        if len(shared) == len(lines):
            shared = set()
    gone = {outside[k] for k in shared}
    return "\n".join(line for i, (line, _) in enumerate(page) if i not in gone)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: page_id, url and its main text."""

    @F.pandas_udf("array<string>")
    def outside(html: pd.Series) -> pd.Series:
        return html.map(lambda page: [line for line, inside in blocks(page) if not inside])

    base = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), F.xxhash64(html, url).alias("row"))
    address = F.regexp_replace(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    places = base.where("url IS NOT NULL AND html != ''").select(
        F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"), F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), "page_id", "row").distinct()
    near = neighbours(places, ["host", "path", "page_id", "row"])
    near = near.withColumn("near", F.when(F.col("next.host") == F.col("host"), F.col("next")).when(F.col("previous.host") == F.col("host"), F.col("previous")))
    near = near.where("near IS NOT NULL").select("host", F.col("page_id").alias("of_id"), F.col("row").alias("of_row"), "near.page_id", "near.row")
    lines = base.select("page_id", "row", outside("html").alias("lines")).dropDuplicates(["page_id", "row"])
    same = F.col("n.page_id").eqNullSafe(F.col("l.page_id")) & (F.col("n.row") == F.col("l.row"))
    near = near.alias("n").join(lines.alias("l"), same).select("n.*", "lines")
    place = F.struct("path", "page_id", "row")
    edges = places.groupBy("host").agg(F.array_distinct(F.array(F.min(place), F.max(place))).alias("edges")).select("host", F.explode("edges").alias("edge")).select("host", "edge.*")
    edges = edges.alias("n").join(lines.alias("l"), same).groupBy("host").agg(F.collect_list(F.struct("n.page_id", "n.row", "lines")).alias("edges"))

    def is_other(page: Column) -> Column:
        own = page["page_id"].eqNullSafe(F.col("of_id")) & (page["row"] == F.col("of_row"))
        return ~own & ~(page["page_id"].eqNullSafe(F.col("page_id")) & (page["row"] == F.col("row")))

    further = F.transform(F.filter("edges", is_other), lambda page: page["lines"])
    near = near.join(edges, "host").select("of_id", "of_row", "lines", further.alias("further"))

    @F.pandas_udf("string")
    def text(html: pd.Series, lines: pd.Series, further: pd.Series) -> pd.Series:
        return pd.Series([
            main_text(blocks(page), *((), ()) if near is None else (list(near), list(map(list, others))))
            for page, near, others in zip(html, lines, further)], dtype=object)

    own = F.col("page_id").eqNullSafe(F.col("of_id")) & (F.col("row") == F.col("of_row"))
    return base.join(near, own, "left").select("page_id", "url", text("html", "lines", "further").alias("text"))
