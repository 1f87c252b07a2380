"""Reading company pages and proxy-source pages.

Pages arrive as HTML strings in a column. Spark has no HTML reader, so Python
runs inside tasks here: an Arrow-batched ``mapInArrow`` pass that builds a
small element tree per page with the standard library's ``html.parser`` and
pulls out raw texts. Everything after it (number cleaning,
years, verdicts, sector splitting) is native Spark.

The tree builder closes ``td``, ``th``, ``tr`` and ``p`` elements the way a
browser does when the markup leaves them open, so an unclosed cell ends where
the next one starts.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import sector_industry_pieces, trim_space

# Tasks receive this module's reader by value, so executors need no copy of
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The five statement sections of a company page, in checking order, with the
# tab that holds the yearly table where a section has several tabs.
SECTIONS = [
    ("profit-loss", None),
    ("balance-sheet", None),
    ("cash-flow", None),
    ("ratios", None),
    ("shareholding", "yearly-shp"),
]

# Class of the proxy-source table that lists endpoints.
ENDPOINT_TABLE_CLASS = "table table-striped table-bordered"

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
_CELL = {"td", "th"}
_TABLE_PART = {"thead", "tbody", "tfoot"}
_CLOSES_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol",
    "p", "pre", "section", "table", "ul",
}


#: Pages read at once. A batch from Spark may hold thousands, and their cells as
#: Python objects take many times the room of the pages.
PAGES_AT_ONCE = 32


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that memory doesn't grow with the rows of a task."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, pred) -> "Element | None":
        return next((e for e in self.iter() if pred(e)), None)

    def find_all(self, pred) -> list["Element"]:
        return [e for e in self.iter() if pred(e)]

    def strings(self) -> Iterator[str]:
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All text nodes as they are."""
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Each text node trimmed of white space, joined with no separator."""
        return "".join(s.strip() for s in self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_until(self, names: set, boundary: set) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                del self.stack[i:]
                return
            if tag in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CELL:
            self._close_until(_CELL, {"tr", "table"})
        elif tag == "tr":
            self._close_until({"tr"}, _TABLE_PART | {"table"})
        elif tag in _TABLE_PART:
            self._close_until(_TABLE_PART, {"table"})
        if tag in _CLOSES_P:
            self._close_until({"p"}, {"table", "td", "th", "button"})
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser splits text at a bare "<"; its pieces are one text node.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _by_id(tag: str, ident: str):
    return lambda e: e.tag == tag and e.attrs.get("id") == ident


def _has_class(tag: str | None, *names: str):
    def pred(e):
        return (tag is None or e.tag == tag) and all(n in e.classes() for n in names)

    return pred


# ---------------------------------------------------------------- statements

def statement_tables(root: Element, sections: list[tuple] = SECTIONS) -> list[tuple]:
    """(section, ord, headers, rows, error) for each of the sections."""
    out = []
    wanted = {sid for sid, _ in sections}
    first: dict[str, Element] = {}
    for e in root.iter():
        if e.tag == "section":
            ident = e.attrs.get("id")
            if ident in wanted and ident not in first:
                first[ident] = e
                if len(first) == len(wanted):
                    break
    for ordinal, (section_id, tab_id) in enumerate(sections, start=1):
        section = first.get(section_id)
        if section is None:
            out.append((section_id, ordinal, None, None, "missing_section"))
            continue
        holder = section
        if tab_id:
            holder = section.find(_by_id("div", tab_id))
            if holder is None:
                out.append((section_id, ordinal, None, None, "missing_tab"))
                continue
        table = holder.find(_has_class("table", "data-table"))
        if table is None:
            out.append((section_id, ordinal, None, None, "missing_table"))
            continue
        thead = table.find(lambda e: e.tag == "thead")
        tbody = table.find(lambda e: e.tag == "tbody")
        headers = [th.stripped_text() for th in thead.find_all(lambda e: e.tag == "th")] if thead else []
        rows = []
        if tbody is not None:
            for tr in tbody.find_all(lambda e: e.tag == "tr"):
                rows.append([td.stripped_text() for td in tr.find_all(lambda e: e.tag == "td")])
        out.append((section_id, ordinal, headers, rows, None))
    return out


_SECTION_TYPE = pa.struct([
    ("section", pa.string()),
    ("section_ord", pa.int32()),
    ("headers", pa.list_(pa.string())),
    ("rows", pa.list_(pa.list_(pa.string()))),
    ("error", pa.string()),
])

SECTIONS_DDL = (
    "sections ARRAY<STRUCT<section: STRING, section_ord: INT, headers: ARRAY<STRING>, "
    "rows: ARRAY<ARRAY<STRING>>, error: STRING>>"
)


def _sections_batches(batches, keys, sections):
    for batch in few_rows(batches):
        html = batch.column("html").to_pylist()
        parsed = []
        for doc in html:
            tables = statement_tables(parse_html(doc or ""), sections)
            parsed.append([
                {"section": s, "section_ord": o, "headers": h, "rows": r, "error": e}
                for s, o, h, r, e in tables
            ])
        cols = [batch.column(k) for k in keys] + [pa.array(parsed, type=pa.list_(_SECTION_TYPE))]
        yield pa.RecordBatch.from_arrays(cols, names=keys + ["sections"])


def parse_statement_pages(pages: DataFrame, keys: list[str], sections: list[tuple] = SECTIONS) -> DataFrame:
    """One row per page: the key columns plus ``sections``, an array of one
    (section, section_ord, headers, rows, error) struct per section, by default
    the five yearly ones in checking order.

    Only the key columns and ``html`` cross into Python; the result carries no
    HTML, so later stages shuffle the small extracted texts only.
    """
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name in keys)
    schema = key_fields + ", " + SECTIONS_DDL
    return pages.select(*keys, "html").mapInArrow(
        lambda it: _sections_batches(it, keys, sections), schema
    )


# ------------------------------------------------------------------ profiles

def company_profile_fields(root: Element) -> dict:
    """Raw profile texts of a company page, or the first missing item."""
    empty = dict.fromkeys(("name", "about", "link", "bse_link", "nse_link", "peers_text"))
    top = root.find(lambda e: e.attrs.get("id") == "top")

    def fail(item):
        return {**empty, "error": item}

    if top is None:
        return fail("name")
    head = top.find(_has_class("div", "flex", "flex-space-between", "flex-gap-8"))
    h1 = head.find(lambda e: e.tag == "h1") if head else None
    if h1 is None:
        return fail("name")
    wide = top.find(_has_class("div", "company-links", "show-from-tablet-landscape"))
    first_a = wide.find(lambda e: e.tag == "a") if wide else None
    if first_a is None or "href" not in first_a.attrs:
        return fail("link")
    profile = None
    for info in top.find_all(_has_class(None, "company-info")):
        profile = info.find(_has_class(None, "company-profile"))
        if profile is not None:
            break
    para = profile.find(lambda e: e.tag == "p") if profile else None
    if para is None:
        return fail("about")
    narrow = profile.find(
        _has_class("div", "company-links", "hide-from-tablet-landscape", "margin-top-20")
    )
    links = [c for c in narrow.children if isinstance(c, Element) and c.tag == "a"] if narrow else []
    if len(links) < 2 or "href" not in links[1].attrs:
        return fail("bse_link")
    nse = links[2].attrs.get("href", "") if len(links) >= 3 else ""
    peers = root.find(lambda e: e.attrs.get("id") == "peers")
    sub = peers.find(_has_class(None, "sub")) if peers else None
    if sub is None:
        return fail("peers")
    return {
        "name": h1.text().strip(),
        "about": para.text(),
        "link": first_a.attrs["href"],
        "bse_link": links[1].attrs["href"],
        "nse_link": nse,
        "peers_text": sub.text(),
        "error": None,
    }


_PROFILE_FIELDS = ["name", "about", "link", "bse_link", "nse_link", "peers_text", "error"]


def _profile_batches(batches, keys):
    for batch in few_rows(batches):
        html = batch.column("html").to_pylist()
        fields = [company_profile_fields(parse_html(doc or "")) for doc in html]
        cols = [batch.column(k) for k in keys]
        cols += [pa.array([f[n] for f in fields], type=pa.string()) for n in _PROFILE_FIELDS]
        yield pa.RecordBatch.from_arrays(cols, names=keys + _PROFILE_FIELDS)


def company_profiles(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Profile of each page: name, about, link, bse_link, nse_link, sector,
    industry and error ('name', 'link', 'about', 'bse_link', 'peers' or
    'short_sector'). Sector and industry are pieces 1 and 3 of the peers line,
    split natively; when error is set every field is NULL."""
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name in keys)
    schema = key_fields + ", " + ", ".join(f"{n} STRING" for n in _PROFILE_FIELDS)
    raw = pages.select(*keys, "html").mapInArrow(lambda it: _profile_batches(it, keys), schema)
    pieces = sector_industry_pieces("peers_text")
    with_pieces = raw.withColumn("_pieces", pieces)
    error = F.coalesce(
        F.col("error"),
        F.when(F.size("_pieces") < 4, F.lit("short_sector")),
    )
    ok = error.isNull()

    def keep(c):
        return F.when(ok, c)

    return with_pieces.select(
        *keys,
        keep(F.col("name")).alias("name"),
        keep(F.col("about")).alias("about"),
        keep(F.col("link")).alias("link"),
        keep(F.col("bse_link")).alias("bse_link"),
        keep(F.col("nse_link")).alias("nse_link"),
        keep(trim_space(F.get("_pieces", 1))).alias("sector"),
        keep(trim_space(F.get("_pieces", 3))).alias("industry"),
        error.alias("error"),
    )


# ----------------------------------------------------------- endpoint tables

def endpoint_table_pairs(root: Element) -> list[str]:
    """'first:second' td texts of each row of the endpoint table, in row order."""
    table = root.find(lambda e: e.tag == "table" and e.attrs.get("class") == ENDPOINT_TABLE_CLASS)
    if table is None:
        return []
    pairs = []
    for tr in table.find_all(lambda e: e.tag == "tr"):
        cells = tr.find_all(lambda e: e.tag == "td")
        if len(cells) >= 2:
            pairs.append(cells[0].text() + ":" + cells[1].text())
    return pairs


def _pairs_batches(batches, keys):
    for batch in few_rows(batches):
        bodies = batch.column("body").to_pylist()
        pairs = [endpoint_table_pairs(parse_html(b)) if b is not None else [] for b in bodies]
        cols = [batch.column(k) for k in keys] + [pa.array(pairs, type=pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(cols, names=keys + ["pairs"])


def endpoint_table_rows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Per document: ``pairs``, the joined first two cells of each endpoint-table row."""
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in keys)
    schema = key_fields + ", pairs ARRAY<STRING>"
    return docs.select(*keys, "body").mapInArrow(lambda it: _pairs_batches(it, keys), schema)
