"""Main text of web pages: everything in the container that encloses a page's own text.

Text that a host repeats on nearly all its pages belongs to its template. The article is the
smallest container around all other running text of a page, with every block inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import map_texts, written

MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?>(?:[^>"']|"[^"]*"|'[^']*')*))>"""
    r"|[!?/]?[a-z][^>]*(?:>|\Z)|[!?][^>]*(?:>|\Z)|/?\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dd dt figcaption td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTROLS = frozenset("button select option".split())
FURNITURE = frozenset("nav header footer aside form menu dialog head".split())
#: Elements that are no furniture, whatever their names say.
CONTENT = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|comments?|disqus|repl(?:y|ies)|"
    r"sidebar|side|menu|nav\w*|breadcrumbs?|header|masthead|footer|share|sharing|social|related|newsletter|subscribe|login|search|"
    r"complementary|contentinfo)"
)
#: Words that mark what is not the article in any part of a name, such as "user-comments" or "sidebar-left".
PART = (
    r"(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|popup|modal|comments?|disqus|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|social|related|newsletter|subscribe)"
)
STATE = r"(?:open|closed|on|off|enabled|disabled|active|visible)"
#: Class, id and role names of page furniture; "has-sidebar", "comments-open" or "page-header" are none.
CHROME = re.compile(
    rf"(?<!\S)(?:(?:site[_-])?{WORD}(?:[_-](?:{WORD}|area|bar|box|buttons|links|list|signup|slot))*"
    rf"|(?!(?:has|is|no|not|with|without)[_-])(?:[a-z0-9]+[_-]+)*{PART}(?![_-]{STATE}(?!\S))(?:[_-]+[a-z0-9]+)*)(?!\S)",
    re.I,
)
KIND = re.compile(r"(header)|comment|disqus|repl(?:y|ies)", re.I)
SPACE = re.compile(r"\s+")
LEVELS = 64  # containers told apart inside each other; deeper ones count as part of the last
CELLS = 8  # parts that the pages of one host are dealt into
SHORT = 25  # characters from which text without a paragraph or the like around it weighs in full


@dataclass
class Furniture:
    """An element that looks like page furniture, and what it holds."""

    tag: str
    depth: int  # stack size with the element on it
    around: Furniture | None
    running: int = 0
    titled: bool = False  # holds the main element or a top heading
    level: int = 1

    def chain(self) -> Iterator[Furniture]:
        at: Furniture | None = self
        while at:
            yield at
            at = at.around

    def holds_article(self, total: int, titled: bool) -> bool:
        """Whether the page's text is mostly in here, so that the element is a frame around the article.

        On a ``titled`` page the article is where the title or main element is. Comments can be
        longer than the article, so they must be all there is.
        """
        if self.titled:
            return 2 * self.running > total
        if self.tag in ("nav", "footer", "aside"):
            return False
        return self.running == total > 0 or not titled and self.tag != "comments" and 2 * self.running > total


def blocks(html: str) -> list[tuple[str, str, int]]:
    """Text blocks outside page furniture: container path, undecoded text, size of its running text."""
    found: list[tuple[str, str, int, Furniture | None, bool]] = []
    stack: list[tuple[str, str]] = []  # tag, path of containers down to it
    inside: Furniture | None = None
    titled = False
    skip = 0  # stack size with the skipped inline element on it
    pieces: list[str] = []
    links = 0

    def flush() -> None:
        nonlocal links, titled
        text = "".join(pieces)
        if text and not text.isspace():
            tags = [t for t, _ in stack[-4:]]
            running = len(SPACE.sub(" ", text).strip()) - 2 * links
            if 0 < running < SHORT and not any(t in TEXTUAL for t in tags):
                running = 1
            title = "h1" in tags
            if title:  # often a link to its own page
                running = max(running, 1)
                titled = True
            found.append((stack[-1][1] if stack else "", text, running, inside, title))
            for f in inside.chain() if inside else ():
                f.running += max(running, 0)
                f.titled |= title
        pieces.clear()
        links = 0

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at and not skip:
            pieces.append(html[at : m.start()])
            if any(t == "a" for t, _ in stack[-2:]):
                links += len(pieces[-1].strip())
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            if skip and not m[2] and stack[skip - 1][0] not in CONTROLS:
                skip = 0  # only inline text is skipped with an inline element
            if not skip:
                flush()
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in ("p", "li"):  # these end an open one, with what is open inside it
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                    if stack[k][0] in BLOCKS:
                        break
            while inside and inside.depth > len(stack):
                inside = inside.around
            names = " ".join(next(filter(None, x), "") for x in NAMES.findall(m[4])) if "=" in m[4] else ""
            path = stack[-1][1] if stack else ""
            if tag in BLOCKS and tag not in TEXTUAL and len(stack) < LEVELS:
                path += f"/{tag}" + "".join(f".{c}" for c in sorted(re.sub(r"\d+", "", names).lower().split()))
            stack.append((tag, path))
            if tag == "main":
                titled = True
                for f in inside.chain() if inside else ():
                    f.titled = True
            named = names and tag not in CONTENT and CHROME.search(names)
            if tag not in BLOCKS:
                if not skip and (named or tag in CONTROLS):
                    skip = len(stack)
            elif inside and inside.level == LEVELS:
                pass
            elif named or tag in FURNITURE and not (tag == "header" and any(t in ("article", "main") for t, _ in stack)):
                kind = KIND.search(named[0]) if named else None
                kind = "header" if kind and kind[1] else "comments" if kind else tag
                inside = Furniture(kind, len(stack), inside, level=inside.level + 1 if inside else 1)
        while inside and inside.depth > len(stack):
            inside = inside.around
        if skip > len(stack):
            skip = 0
    if not skip:
        pieces.append(html[at:])
    flush()
    total = sum(max(b[2], 0) for b in found)
    outer = lambda f: [x for x in f.chain() if not x.holds_article(total, titled)] if f else []
    hidden = [outer(f) for *_, f, _ in found]
    untitled = not any(b[4] and not h for b, h in zip(found, hidden))  # then the title stands in a header
    return [b[:3] for b, h in zip(found, hidden) if not h or untitled and b[4] and all(f.tag == "header" for f in h)]


def containers(found: list[tuple[str, str, int]]) -> dict[str, tuple[int, int]]:
    """Size and checksum of the running text directly in each container; "" stands for the whole page."""
    out: dict[str, tuple[int, int]] = {}
    for path, text, running in found:
        if running > 0:
            for key in {path, ""}:
                size, check = out.get(key, (0, 0))
                out[key] = size + running, crc32(text.strip().encode(), check)
    return out


def article(found: list[tuple[str, str, int]], template: list[str] | None) -> str:
    """All blocks in the smallest container around the running text that is not in ``template``."""
    running = [path for path, _, size in found if size > 0]
    steps = commonprefix([p.split("/") for p in running if p not in (template or ())] or [p.split("/") for p in running])
    for k in range(len(steps), 0, -1):
        if steps[k - 1].partition(".")[0] in ("article", "main"):
            steps = steps[:k]
            break
    around = "/".join(steps)
    plain = (SPACE.sub(" ", unescape(text)).strip() for path, text, _ in found if f"{path}/".startswith(f"{around}/") or not around)
    return "\n".join(filter(None, plain))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the markup.

    The text has the article's blocks in page order, one to a line, with character
    references decoded and white space inside a block turned into single spaces. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out, unless the article itself is inside one. Null or empty markup gives an empty text.
    Pages without a host count as one host. The two columns replace input columns of the
    same names.

    A container is part of a host's template if it has the same text on at least three pages and
    four fifths of all. Where that would be half of the host's text, its pages are copies and
    nothing counts as template.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host)

    def sizes():
        def compute(part: pa.RecordBatch) -> dict[str, object]:
            rows = part.column(part.schema.get_field_index(html)).to_pylist()
            found = [containers(blocks(x or "")) for x in rows]
            return {"held": [[{"path": p, "size": n, "check": c} for p, (n, c) in x.items()] for x in found]}

        return compute

    held = map_texts(pages.select("_host", html), html, "held array<struct<path: string, size: long, check: long>>", sizes, (html,))
    held = held.select("_host", F.inline("held")).groupBy("_host", "path")
    held = held.agg(F.count("*").alias("n"), F.sum("size").alias("size"), (F.min("check") == F.max("check")).alias("same"))
    held = written(held, "page_containers")
    whole = held.where("path = ''").select("_host", F.col("n").alias("pages"), F.col("size").alias("total"))
    same = held.where("path != '' and same and n >= 3").join(whole, "_host").where("5 * n >= 4 * pages").groupBy("_host")
    same = same.agg(F.collect_list("path").alias("_template"), F.sum("size").alias("size"), F.max("total").alias("total"))
    # written, so that Spark knows its size and moves it rather than the pages; else a host's pages are dealt into cells
    cells = F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1)))
    template = written(same.where("2 * size < total").select("_host", cells.alias("_cell"), "_template"), "host_templates")
    pages = pages.withColumn("_cell", F.pmod(F.xxhash64(url, html), F.lit(CELLS)).cast("int"))

    def texts():
        def compute(part: pa.RecordBatch) -> dict[str, object]:
            column = lambda name: part.column(part.schema.get_field_index(name)).to_pylist()
            text = [article(blocks(x or ""), paths) for x, paths in zip(column(html), column("_template"))]
            return {"text": text, "n_chars": list(map(len, text))}

        return compute

    return map_texts(pages.join(template, ["_host", "_cell"], "left"), html, "text string, n_chars long", texts, (html, "_host", "_cell", "_template"))
