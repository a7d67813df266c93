"""Main text of web pages by page differencing, checked against the markup.

Menus, forms, adverts and comments named as such are no text. Elements that hold
the article, such as a form around the whole page, are no asides. The template
shows by comparison: the pages of a host are sorted by URL path, each is aligned
with its neighbour by the longest common subsequence of text blocks, and shared
blocks are deleted. Articles quote each other and share headings, so a shared
block stays where an article or main element confirms that it is text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace, bounded_text_batches

# Elements that end a text block.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary
table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of the text, and names of a class or id that say the same.
ASIDE = frozenset("nav footer aside form button select dialog menu head svg canvas audio video object".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disclaimer footer login menu nav navbar navigation newsletter notice notices pager pagination
popup promo related share sharing sidebar social sponsored subscribe toolbar widget""".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
|<(?P<raw>script|style|title|textarea|iframe|noscript|template|noembed|noframes|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
|<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*+)(?P<attributes2>[^>]*+)>
|<[!?/][^>]*+>""", re.S | re.I | re.X)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Where a block lies: in an aside, in no marked text, in an article or main element, there in an element whose name
# hints at an aside (site-footer, share-buttons).
_OUT, _OPEN, _MAIN, _HINTED = range(4)
# What becomes of a block: it is text, it is text unless a neighbour shares it, it only serves the comparison.
_SURE, _UNLESS_SHARED, _COMPARED = range(3)


def _labels(attributes: str) -> set[str]:
    """Whole class, id and role names."""
    return {name for found in _LABELS.findall(attributes.lower()) for name in "".join(found).split()}


def _is_aside(name: str, labels: set[str], around: int) -> bool:
    return name in ASIDE or (name == "header" and around < _MAIN) or (
        name not in ("body", "html", "main") and not labels.isdisjoint(ASIDE_WORDS))


def _hints_at_aside(labels: set[str]) -> bool:
    return any(not ASIDE_WORDS.isdisjoint(re.split("[-_]", label)) for label in labels)


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its main text, and the blocks of it (else all undecided blocks) in page order."""
    marked, blocks = judged_blocks(page)
    return marked, [text for text, fate in blocks if fate != _COMPARED]


def judged_blocks(page: str) -> tuple[bool, list[tuple[str, int]]]:
    """Whether the page marks its main text, and all blocks outside asides with what the markup says of them.

    Where every article (or every main element) lies in asides, those around the
    least enclosed ones are no asides, and the page is read again with them.
    """
    holders: frozenset[int] = frozenset()
    while True:
        marked, blocks, enclosed = _read_page(page, holders)
        more = set()
        for asides in enclosed.values():
            least = min(map(len, asides))
            more.update(*(a for a in asides if len(a) == least))
        if not more:
            fates = {_OPEN: _COMPARED if marked else _UNLESS_SHARED, _MAIN: _SURE, _HINTED: _UNLESS_SHARED}
            return marked, [(text, fates[region]) for text, region in blocks]
        holders |= more


def _read_page(page: str, holders: frozenset[int]) -> tuple[bool, list[tuple[str, int]], dict[str, list[tuple[int, ...]]]]:
    """Whether main text is marked, the blocks outside asides with their region, and the articles and main elements.

    For each of the latter stand the places of the asides that it is or lies in.
    holders: places of elements that are no asides whatever their name.
    """
    enclosed: dict[str, list[tuple[int, ...]]] = {}
    asides: tuple[int, ...] = ()
    found: list[tuple[str, int]] = []
    stack, open_names, text, region, marked = [], Counter(), [], _OPEN, False

    def flush() -> None:
        block = " ".join("".join(text).split())
        if block and region != _OUT:
            found.append((block, region))
        text.clear()

    def close(name: str) -> None:
        nonlocal region, asides
        while open_names[name]:
            last, region, asides = stack.pop()
            open_names[last] -= 1
            if last == name:
                break

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and region != _OUT:
            text.append(html.unescape(page[at:token.start()]))
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
            if not (token["end"] or token["end2"]) and open_names["p"]:
                close("p")
        elif name == "br":
            text.append(" ")
        if token["end"] or token["end2"]:
            if name not in BLOCKS and open_names[name]:
                flush_after = region
                close(name)
                if region != flush_after:  # text of an inline element that lies elsewhere
                    region, flush_after = flush_after, region
                    flush()
                    region = flush_after
            else:
                close(name)
        elif name not in VOID:
            attributes = token["attributes"] or token["attributes2"] or ""
            labels = _labels(attributes) if "=" in attributes else set()
            aside = at not in holders and _is_aside(name, labels, region)
            around = (*asides, at) if aside else asides
            main = name in ("article", "main") or ("main" in labels and "role" in attributes.lower())
            if main:
                enclosed.setdefault("article" if name == "article" else "main", []).append(around)
            inner = _OUT if around else _MAIN if main else region
            if inner == _MAIN and not main and name in BLOCKS and _hints_at_aside(labels):
                inner = _HINTED
            if inner != region:
                flush()
            stack.append((name, region, asides))
            open_names[name] += 1
            region, asides = inner, around
            marked |= inner == _MAIN
    if region != _OUT:
        text.append(html.unescape(page[at:]))
    flush()
    return marked, found, enclosed


def shared_lines(lines: list, other: list) -> set[int]:
    """Places in `lines` of a longest common subsequence with `other` (bit-parallel, one row per line of other).

    Equal beginnings and ends belong to it, lines that only one side has do not; the search is for the rest.
    """
    start, end = 0, 0
    shorter = min(len(lines), len(other))
    while start < shorter and lines[start] == other[start]:
        start += 1
    while end < shorter - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    shared = {*range(start), *range(len(lines) - end, len(lines))}
    there = set(other[start:len(other) - end])
    kept = [i for i in range(start, len(lines) - end) if lines[i] in there]
    places: dict = {}
    for at, i in enumerate(kept):
        places[lines[i]] = places.get(lines[i], 0) | 1 << at
    full = (1 << len(kept)) - 1
    row, rows = full, []
    for line in other[start:len(other) - end]:
        if line in places:
            hit = row & places[line]
            row = ((row + hit) | (row - hit)) & full
            rows.append(row)
    i, j = len(kept) - 1, len(rows) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            shared.add(kept[i])
            i, j = i - 1, j - 1
    return shared


def _template(lines: list, neighbours: list[list]) -> set[int]:
    """Places of the blocks shared with the first neighbour that is not a mere copy."""
    for other in neighbours:
        shared = shared_lines(lines, other)
        if len(shared) < len(lines):
            return shared
    return set()


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, path, content, lines, fates), sorted in this order, to (host, content, deleted).

    lines: a hash of every block. deleted: places of the shared blocks that the markup does not confirm; pages
    without any are left out.
    """

    def rows() -> Iterator[dict | None]:
        for batch in batches:
            yield from batch.to_pylist()
        yield None

    def emit(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
            (pa.string(), pa.binary(), pa.list_(pa.int32())))], ["host", "content", "deleted"])

    before, current, out = None, None, []
    for after in rows():
        if current is not None:
            near = [x["lines"] for x in (before, after) if x and x["host"] == current["host"]]
            shared = _template(current["lines"], near)
            deleted = sorted(i for i in shared if current["fates"][i] == _UNLESS_SHARED)
            if deleted:
                out.append((current["host"], current["content"], deleted))
            if len(out) == 500:
                yield emit(out)
                out = []
        before, current = current, after
    yield emit(out)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has an empty text. Blocks are joined by a blank line;
    white space inside a block is one space. Repeated pages are treated alike.
    """
    spark = pages.sparkSession
    bounded_text_batches(spark)
    block = pa.struct([("text", pa.string()), ("fate", pa.int8())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                blocks = [[{"text": text, "fate": fate} for text, fate in judged_blocks(p.as_py() or "")[1]]
                          for p in batch.column(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(blocks, pa.list_(block))],
                                                 ["page_id", "url", "blocks"])

    work = Workspace(spark, "pages")
    parsed = work.save(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInArrow(parse, "page_id long, url string, blocks array<struct<text: string, fate: tinyint>>"), "parsed")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    content = F.sha2(F.concat_ws("\n", "blocks.text", F.col("blocks.fate").cast("array<string>")), 256)
    parsed = parsed.withColumns({"host": F.lower(F.substring_index(address, "/", 1)), "content": F.unhex(content)})
    # Copies within a host show no template, so each content is compared once, at its first path.
    page = F.struct(F.regexp_replace(address, "^[^/]*", "").alias("path"), F.col("blocks.fate").alias("fates"),
                    F.transform("blocks.text", lambda line: F.xxhash64(line)).alias("lines"))
    contents = parsed.select("host", "content", page.alias("page")).groupBy("host", "content").agg(
        F.min("page").alias("first")).select("host", "first.path", "content", "first.lines", "first.fates")
    # Ranges split a host with many pages; neighbours by path stay together.
    order = ["host", "path", "content"]
    # Written, so that the join knows its size: where few pages lose blocks, no text is shuffled.
    templates = work.save(contents.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _difference, "host string, content binary, deleted array<int>"), "templates")
    deleted = F.coalesce("deleted", F.array().cast("array<int>"))
    text = F.filter("blocks", lambda b, i: (b["fate"] == _SURE) | (
        (b["fate"] == _UNLESS_SHARED) & ~F.array_contains(deleted, i)))
    return parsed.join(templates, ["host", "content"], "left").select(
        "page_id", "url", F.array_join(F.transform(text, lambda b: b["text"]), "\n\n").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
