"""Main text of web pages, by wrappers inferred from the pages of each host.

A page's tokens (tags and text) are read into nested groups. Pages of one
host mostly come from few templates, so their groups are aligned one page
after the other: where two pages differ, the groups that only one has become
optional, and neighbours of the same kind become one repeated group. No
alternatives are kept, so the result is a regular expression without
unions, the host's wrapper, with a slot wherever pages carry text. The
wrapper knows how much text all pages together have in each group, which
shows the group that holds the articles. It also knows the lines that are the
same on every page: they belong to the template and fill no slot. The text of
the articles' group, less those lines and what is marked as a menu, an advert,
a comment and the like, is the main text.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|$)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
# Elements that a new element of the same kind, or any block, ends.
ENDED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6 dt dd".split())
ENDED_BY_SAME = {"li": "ul ol menu", "tr": "table", "td": "tr", "th": "tr", "option": "select"}
TEXT_BLOCKS = ENDED_BY_BLOCK | {"li", "td", "th", "tr", "pre", "blockquote", "ul", "ol", "table", "tbody", "figure", "dl"}
ARTICLES = ("article", "main")
# Elements, roles and words in class or id names that mark page furniture.
FURNITURE_TAGS = frozenset("nav footer aside form button dialog head menu".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu form".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# A name marks furniture only if all its words do or just say what part of a page it is.
PART_WORDS = frozenset(
    "area articles bar block body bottom box button buttons card container content form head header icon icons inner item "
    "items left links list main panel post posts right row section site stories text title top unit wrap wrapper".split())
# What readers add is no article, even if it is marked as one.
READER_WORDS = frozenset("comment comments reply replies disqus".split())
# Lines that this many different pages of a host all have belong to the template.
TEMPLATE_PAGES = 10
WHITE = re.compile(r"\s+")


class Group:
    """A group of the wrapper or of one page. ``size`` is the length of the
    text in it; texts of a page are among the ``parts`` as strings.

    The outermost group of a wrapper also has the hashes of the lines that all
    pages share (``shared``; None before any page with text) and of a few of
    the pages themselves (``pages``), to tell pages from copies of one page.
    """

    __slots__ = ("kind", "size", "parts", "optional", "repeated", "furniture", "shared", "pages")

    def __init__(self, kind: str, furniture: bool = False):
        self.kind, self.furniture = kind, furniture
        self.size, self.parts, self.optional, self.repeated = 0, [], False, False
        self.shared: set[int] | None = None
        self.pages: list[int] = []

    def groups(self) -> list[Group]:
        return [p for p in self.parts if isinstance(p, Group)]

    def packed(self) -> list:
        about = [self.kind, self.size, self.optional, self.repeated, self.furniture, [g.packed() for g in self.groups()]]
        return about if self.shared is None else [*about, sorted(self.shared), self.pages]

    @classmethod
    def unpacked(cls, row: list) -> Group:
        group = cls(row[0], row[4])
        group.size, group.optional, group.repeated = row[1:4]
        group.parts = [cls.unpacked(r) for r in row[5]]
        if len(row) > 6:
            group.shared, group.pages = set(row[6]), row[7]
        return group

    def pattern(self) -> str:
        """The group as a regular expression over tags and text slots."""
        inner = "".join(g.pattern() for g in self.groups()) or "#text"
        mark = {(True, True): "*", (True, False): "?", (False, True): "+"}.get((self.optional, self.repeated), "")
        return f"(<{self.kind}>{inner}</{self.kind}>){mark}"


def _marks_furniture(name: str, words: frozenset[str]) -> bool:
    own = set(re.findall(r"[a-z]+", name))
    return bool(own & words) and own <= words | PART_WORDS


def _opened(tag: str, attributes: str, in_article: bool) -> Group:
    names, furniture, role = [], tag in FURNITURE_TAGS, ""
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id"):
            names += value.split()
        elif name == "role":
            role = value
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            furniture = True
    # The outermost article is the page's own, whatever else its names say.
    words = READER_WORDS if tag in ARTICLES and not in_article else FURNITURE_WORDS
    furniture |= role in FURNITURE_ROLES or (tag not in ("body", "html") and any(_marks_furniture(n, words) for n in names))
    first = re.findall(r"[a-z]+", " ".join(names))[:1]
    kind = "main" if role == "main" else "article" if role == "article" else ".".join([tag, *first]) if tag not in ARTICLES else tag
    return Group(kind, furniture)


def read_page(source: str | None) -> Group:
    """The groups of a page. Elements left open end where their parent ends;
    stray end tags are passed over."""
    root = Group("page")
    stack, tags, at = [root], ["page"], 0
    source = source or ""

    def text(value: str) -> None:
        if value:
            stack[-1].parts.append(html.unescape(value))

    for token in TOKEN.finditer(source):
        text(source[at:token.start()])
        at = token.end()
        if token["data"] is not None:
            text(html.escape(token["data"]))
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            text(" ")
        elif token["close"]:
            if tag in tags:
                cut = len(tags) - 1 - tags[::-1].index(tag)
                del stack[cut:], tags[cut:]
            stack[-1].parts.append(Group("end"))
        else:
            while tags[-1] in ENDED_BY_BLOCK:
                stack.pop(), tags.pop()
            if tag in ENDED_BY_SAME and tag in tags:
                cut = len(tags) - 1 - tags[::-1].index(tag)
                if not set(ENDED_BY_SAME[tag].split()) & set(tags[cut:]):
                    del stack[cut:], tags[cut:]
            in_article = any(t in ARTICLES for t in tags)
            group = _opened(tag, token["attrs"], in_article)
            if tag == "header" and not in_article:
                group.furniture = True
            stack[-1].parts.append(group)
            stack.append(group)
            tags.append(tag)
    text(source[at:])
    return root


def skeleton(page: Group) -> Group:
    """A page's groups without its texts, neighbours of one kind folded."""
    folded = Group(page.kind, page.furniture)
    folded.size = sum(len(p) for p in page.parts if isinstance(p, str))
    for group in page.groups():
        if group.kind == "end":
            continue
        inner = skeleton(group)
        folded.size += inner.size
        if folded.parts and folded.parts[-1].kind == inner.kind:
            folded.parts[-1] = aligned(folded.parts[-1], inner)
            folded.parts[-1].repeated = True
        else:
            folded.parts.append(inner)
    return folded


def page_wrapper(source: str | None) -> Group:
    """The wrapper of a single page."""
    page = read_page(source)
    wrapper, lines = skeleton(page), text_lines(page)
    if lines:
        wrapper.shared = {_line_hash(line) for line in lines}
        wrapper.pages = [_line_hash("\n".join(lines))]
    return wrapper


def _line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line)


def aligned(a: Group, b: Group) -> Group:
    """The wrapper of everything that ``a`` or ``b`` matches."""
    out = Group(a.kind, a.furniture and b.furniture)
    out.shared = a.shared & b.shared if a.shared is not None and b.shared is not None else a.shared if b.shared is None else b.shared
    out.pages = sorted({*a.pages, *b.pages})[:TEMPLATE_PAGES]
    out.size, out.optional, out.repeated = a.size + b.size, a.optional or b.optional, a.repeated or b.repeated
    left, right = [g.kind for g in a.parts], [g.kind for g in b.parts]
    if left == right:
        out.parts = [aligned(x, y) for x, y in zip(a.parts, b.parts)]
        return out
    for step, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if step == "equal":
            new = [aligned(x, y) for x, y in zip(a.parts[i:j], b.parts[k:m])]
        else:
            new = a.parts[i:j] + b.parts[k:m]
            for group in new:
                group.optional = True
        for group in new:
            if out.parts and out.parts[-1].kind == group.kind:
                out.parts[-1] = aligned(out.parts[-1], group)
                out.parts[-1].repeated = True
            else:
                out.parts.append(group)
    return out


def main_group(wrapper: Group) -> list[str]:
    """Kinds from the outermost group to the one that holds the articles: the
    largest marked as an article, or else the smallest that has most of the text."""
    marked: list[tuple[int, int, list[str]]] = []

    def search(group: Group, path: list[str]) -> None:
        for g in group.groups():
            if not g.furniture:
                if g.kind in ARTICLES:
                    marked.append((g.size if g.kind == "article" else g.size // 2, -len(path), [*path, g.kind]))
                search(g, [*path, g.kind])

    search(wrapper, [])
    if marked and max(marked)[0] > 0:
        return max(marked)[2]
    path, group = [], wrapper
    while True:
        inner = [g for g in group.groups() if not g.furniture]
        largest = max(inner, key=lambda g: g.size, default=None)
        if largest is None or largest.kind.split(".")[0] in TEXT_BLOCKS or largest.size <= 0.6 * sum(g.size for g in inner):
            return path
        path, group = [*path, largest.kind], largest


def text_lines(*groups: Group) -> list[str]:
    """The text in some groups, a line for each block, without page furniture."""
    lines: list[str] = []

    def collect(group: Group) -> None:
        line = ""
        for part in group.parts:
            if isinstance(part, str):
                line += part
                continue
            lines.append(line)
            line = ""
            if not part.furniture:
                collect(part)
        lines.append(line)

    for group in groups:
        collect(group)
    return [clean for line in lines if (clean := WHITE.sub(" ", line).strip())]


def template_lines(wrapper: Group) -> list[int]:
    """Hashes of the lines that belong to the host's template."""
    return sorted(wrapper.shared or ()) if len(wrapper.pages) >= TEMPLATE_PAGES else []


def main_text(source: str | None, path: list[str], template: Collection[int] = ()) -> str:
    """Text of the groups at ``path``, a line for each block, without the
    lines of the ``template``. A page without such a group has another
    template: its own groups decide.

    If a host's pages have most of their text in common, they are versions of
    one article, and it stays whole.
    """
    page = read_page(source)

    def at(group: Group, rest: list[str]) -> list[Group]:
        return [group] if not rest else [f for g in group.groups() if g.kind == rest[0] and not g.furniture for f in at(g, rest[1:])]

    lines = text_lines(*(at(page, path) or at(page, main_group(skeleton(page)))))
    own = [line for line in lines if _line_hash(line) not in template] if template else lines
    return "\n".join(own if 2 * sum(map(len, own)) > sum(map(len, lines)) else lines)


def _merge(frames: Iterator[pd.DataFrame], read) -> Iterator[pd.DataFrame]:
    """One wrapper for each host of neighbouring rows; the last host of a
    batch is kept for the next, so sorted rows give one wrapper per host."""
    held: dict[str, Group] = {}
    for frame in frames:
        for host, value in zip(frame["host"], frame["value"]):
            wrapper = read(value)
            held[host] = aligned(held[host], wrapper) if host in held else wrapper
        done = list(held)[:-1]
        yield pd.DataFrame([(h, json.dumps(held.pop(h).packed())) for h in done], columns=["host", "value"])
    yield pd.DataFrame([(h, json.dumps(g.packed())) for h, g in held.items()], columns=["host", "value"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, value)``: the wrapper of each host of rows ``(host, html)``, as
    JSON. Each task first merges its own pages, so a host of any size sends
    a few small wrappers; these are sorted by host and merged as they arrive."""
    fields = "host string, value string"
    own = pages.select("host", F.col("html").alias("value")).mapInPandas(
        lambda frames: _merge(frames, page_wrapper), fields)
    return own.repartition("host").sortWithinPartitions("host").mapInPandas(
        lambda frames: _merge(frames, lambda value: Group.unpacked(json.loads(value))), fields)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, from its whole html.

    A null html counts as empty and gives an empty text; pages with a null
    url share a wrapper. Repeated rows give repeated results.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            wrappers = [Group.unpacked(json.loads(v)) for v in frame["value"]]
            yield pd.DataFrame({"of_host": frame["host"], "place": [json.dumps([main_group(w), template_lines(w)]) for w in wrappers]})

    places = staged(infer_wrappers(rows).mapInPandas(place, "of_host string, place string"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source, *json.loads(place)) for source, place in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    # The table of places is small for most collections and then sent to all tasks; Spark checks its size.
    return rows.join(places, rows["host"] == places["of_host"]).select("page_id", "url", "html", "place").mapInArrow(
        extract, f"{kept}, text string")
