"""Extract the main text of web pages with wrappers learned from the pages of each host.

Pages of one host come from the same templates.  A wrapper is a regular expression
without alternatives that all pages of a host match: elements in order, some of them
optional, some repeated, with slots where text stands.  It starts as the first page and is aligned with
one page after the other.  Where they differ, what only one of them has becomes
optional, and neighbours of the same build become one repeated group.

Seen over all pages, a slot tells more than on one: a text that never changes belongs
to the template, and the element that holds most of the changing text is the article.  A line
that never changes but stands as one more paragraph of the article can't be told from it.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import md5
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.llm.url_filter import url_host
from tunetrail.plans.workspace import written

#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements whose content is no text of the page.
SILENT = set("script style noscript template iframe object svg math textarea select button canvas audio video title".split())
#: Elements that are never part of an article.
ASIDE = set("nav footer aside form menu dialog fieldset".split())
#: Elements within so many others count as parts of the innermost of these.
DEEPEST = 150
#: Words in a class, id or role that mark what is not part of an article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus discussion footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags teaser toolbar widget".split()
)
#: Elements that end an open paragraph.
_ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the second list, unless one of the third lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_MARK = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)

# A node is [name, children], and a slot is ["", what is known of its texts].  Names are a tag and its marks.


@lru_cache(100_000)
def _name(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role, without numbers."""
    marks = set()
    for kind, value in _MARK.findall(attributes):
        marks.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", html.unescape(value)).lower()) if kind.lower() != "hidden" else ["hidden"])
    return " ".join([tag, *sorted(marks)])


def parse(page: str) -> tuple[list, list[tuple[str, int]]]:
    """The elements of a page and its blocks of text, each with how many characters are links.

    A block is what stands between the tags of elements that are not `INLINE`.  End
    tags may be missing where HTML allows that, and anywhere at the end.
    """
    root = ["page", []]
    open_, blocks = [("page", root)], []
    text, linked, in_link, at, too_deep = [], 0, False, 0, 0

    def end_block() -> None:
        nonlocal text, linked
        block = " ".join(html.unescape("".join(text)).split()) if text else ""
        if block:
            open_[-1][1][1].append(["", [len(blocks)]])
            blocks.append((block, linked))
        text, linked = [], 0

    def close(depth: int) -> None:
        end_block()
        del open_[depth:]

    while token := _TOKEN.search(page, at):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        if token[2] is None:
            continue
        tag, ends = token[2].lower(), bool(token[1])
        if tag in INLINE:
            in_link = not ends if tag == "a" else in_link
        elif tag == "br":
            text.append(" ")
        elif ends and too_deep:
            end_block()
            too_deep -= 1
        elif ends:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    close(depth)
                    break
        elif tag in SILENT:
            if not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        else:
            if tag in _ENDS_P and open_[-1][0] == "p":
                close(-1)
            closed, held = _ENDS.get(tag, ((), ()))
            for depth in range(len(open_) - 1, 0, -1) if closed else ():
                if open_[depth][0] in held:
                    break
                if open_[depth][0] in closed:
                    close(depth)
                    break
            end_block()
            in_link = False
            if tag not in VOID and len(open_) >= DEEPEST:
                too_deep += 1
            elif tag not in VOID:
                node = [_name(tag, token[3]), []]
                open_[-1][1][1].append(node)
                open_.append((tag, node))
    text.append(page[at:])
    end_block()
    return root, blocks


def _alike(a: list, b: list) -> bool:
    """Whether two nodes have the same name and at least half of their children's names in common."""
    if a[0] != b[0]:
        return False
    if not a[0]:
        return True
    x, y = {n[0] for n in a[1]}, {n[0] for n in b[1]}
    return 2 * len(x & y) >= len(x | y)


def _parts(node: list) -> frozenset:
    """The names of a node's children."""
    return frozenset(n[0] for n in node[1]) if node[0] else frozenset()


def _unite(a: list, b: list, add: Callable) -> list:
    """One node that two alike ones match."""
    return [a[0], _align(a[1], b[1], add)] if a[0] else ["", add(a[1], b[1])]


def _pairs(a: list, b: list) -> Iterator[tuple[int | None, int | None]]:
    """The longest alignment of two lists of nodes; what has no partner in the other list comes alone.

    Row i of the table of longest alignments tells for a[i:] which nodes of b make them longer: those whose bit,
    counted from the end of b, is 0.  About the square root of all rows are held at a time.
    """
    if len(a) == len(b) and all(map(_alike, a, b)):
        yield from zip(range(len(a)), range(len(b)), strict=True)
        return
    places: dict[str, dict[frozenset, list]] = {}
    for k, node in enumerate(reversed(b)):
        places.setdefault(node[0], {}).setdefault(_parts(node), [node, 0])[1] |= 1 << k
    partners, known = [], {}
    for node in a:
        kind = node[0], _parts(node)
        if kind not in known:
            known[kind] = sum(bits for other, bits in places.get(node[0], {}).values() if _alike(node, other))
        partners.append(known[kind])

    def rows(first: int, last: int, row: int) -> Iterator[tuple[int, int]]:
        for i in range(last - 1, first - 1, -1):
            same = row & partners[i]
            row = ((row + same) | (row - same)) & none
            yield i, row

    none, step = (1 << len(b)) - 1, isqrt(len(a)) + 1
    kept = {len(a): none} | {i: row for i, row in rows(0, len(a), none) if i % step == 0}
    near: dict[int, int] = {}
    i = j = 0
    while i < len(a) or j < len(b):
        rest = len(b) - j
        if i < len(a) and rest and partners[i] >> (rest - 1) & 1:
            yield i, j
            i, j = i + 1, j + 1
            continue
        if i < len(a) and rest and not (i in near and i + 1 in near):
            end = min(i - i % step + step, len(a))
            near = {end: kept[end]} | dict(rows(i, end, kept[end]))
        if not rest or (i < len(a) and not ((near[i] ^ near[i + 1]) & ((1 << rest) - 1)).bit_count() % 2):
            yield i, None
            i += 1
        else:
            yield None, j
            j += 1


def _align(a: list, b: list, add: Callable) -> list:
    return _folded([b[j] if i is None else a[i] if j is None else _unite(a[i], b[j], add) for i, j in _pairs(a, b)], add)


def _folded(nodes: list, add: Callable, longest: int = 4) -> list:
    """Make one group of neighbouring groups, of up to `longest` nodes each, that are alike."""
    for size in range(1, longest + 1):
        out: list = []
        for node in nodes:
            out.append(node)
            if len(out) >= 2 * size and all(map(_alike, out[-2 * size : -size], out[-size:])):
                again = out[-size:]
                del out[-size:]
                out[-size:] = [_unite(x, y, add) for x, y in zip(out[-size:], again, strict=True)]
        nodes = out
    return nodes


def _fold(node: list) -> list:
    return [node[0], _folded([_fold(n) for n in node[1]], lambda x, y: x + y)] if node[0] else node


def _slots(node: list) -> Iterator[list]:
    if not node[0]:
        yield node
    else:
        for child in node[1]:
            yield from _slots(child)


def _shape(node: list) -> list:
    return [node[0], [_shape(n) for n in node[1]]] if node[0] else [""]


def _described(page: str | None) -> tuple[str, list[list[int]], list[tuple[str, int]]]:
    """A page's shape, the blocks in each slot of it, and all blocks."""
    root, blocks = parse(page or "")
    root = _fold(root)
    return json.dumps(_shape(root), ensure_ascii=False, separators=(",", ":")), [slot[1] for slot in _slots(root)], blocks


def _key(shape: str) -> bytes:
    return md5(shape.encode("utf-8", "surrogatepass")).digest()


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            shape, slots, blocks = _described(page)
            for number, slot in enumerate(slots):
                text = " ".join(blocks[k][0] for k in slot)
                sign = zlib.crc32(text.encode("utf-8", "surrogatepass"))
                rows.append((host, shape, number, len(text), sum(blocks[k][1] for k in slot), sign, sign))
        types = [pa.string(), pa.string(), *[pa.int64()] * 5]
        columns = zip(*rows, strict=True) if rows else [()] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "shape", "slot", "chars", "linked", "lowest", "highest"]
        )


# What a wrapper knows of a slot's texts: pages, characters, those in links, and the least and greatest checksum.


def _add(a: list, b: list) -> list:
    return [a[0] + b[0], a[1] + b[1], a[2] + b[2], min(a[3], b[3]), max(a[4], b[4])]


def _joined(table: pa.Table) -> pa.Table:
    """Align all wrappers of a group."""
    wrappers = sorted(table.column("wrapper").to_pylist())  # so that the result does not depend on their order
    whole = json.loads(wrappers[0])
    for one in wrappers[1:]:
        whole = _unite(whole, json.loads(one), _add)
    return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(whole, ensure_ascii=False)]})


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put what is known of the slots into their places in the shape."""
    for batch in batches:
        wrappers = []
        for shape, known in zip(batch.column("shape").to_pylist(), batch.column("known").to_pylist(), strict=True):
            root = json.loads(shape)
            for slot, row in zip(_slots(root), known, strict=True):
                slot.append(list(row.values())[1:])
            wrappers.append(json.dumps(root, ensure_ascii=False))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(wrappers, pa.string())], ["host", "wrapper"])


def infer_wrappers(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn a wrapper (host, wrapper) for each host of `pages` (host, html); also return all (host, shape).

    Pages of one shape count as one, with sums over their texts, so a host with a large share
    of all pages brings only its shapes together.  These are aligned in parts first.
    """
    slots = pages.select("host", "html").mapInArrow(
        _slot_rows, "host string, shape string, slot long, chars long, linked long, lowest long, highest long"
    )
    known = slots.groupBy("host", "shape", "slot").agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
    )
    stats = F.struct("slot", "pages", "chars", "linked", "lowest", "highest")
    shapes = written(known.groupBy("host", "shape").agg(F.sort_array(F.collect_list(stats)).alias("known")), "wrappers")
    wrappers = shapes.mapInArrow(_filled, "host string, wrapper string")
    part = F.pmod(F.xxhash64("wrapper"), F.lit(64))
    for keys in ([F.col("host"), part.alias("part")], [F.col("host")]):
        wrappers = wrappers.groupBy(*keys).applyInArrow(lambda _, table: _joined(table), "host string, wrapper string")
    return wrappers, shapes.select("host", "shape")


def _marked(node: list, inside: bool = False) -> bool:
    """Whether an element's name says that it is no part of the article; `inside` tells if it stands in one."""
    tag, *marks = node[0].split(" ")
    if tag in ASIDE or "hidden" in marks or (tag == "header" and not inside):
        return True
    whole = tag in ("html", "body") or (tag in ("article", "main") and not inside)  # their marks describe the page
    return not whole and not ASIDE_WORDS.isdisjoint(marks)


def _size(node: list, inside: bool = False) -> int:
    """Characters outside links that may belong to an article."""
    if not node[0]:
        return max(node[1][1] - node[1][2], 0)
    named = inside or node[0].split(" ")[0] in ("article", "main")
    return 0 if _marked(node, inside) else sum(_size(n, named) for n in node[1])


def _elements(node: list) -> Iterator[list]:
    if node[0] and not _marked(node):
        yield node
        for child in node[1]:
            yield from _elements(child)


def _article(wrapper: list) -> list:
    """The element of a wrapper that holds the article."""
    elements = list(_elements(wrapper))
    largest = lambda fits: max((n for n in elements if fits(*n[0].split(" "))), key=_size, default=None)
    article, main = largest(lambda tag, *_: tag == "article"), largest(lambda tag, *marks: tag == "main" or "main" in marks)
    if article and (not main or 2 * _size(article) >= _size(main)):
        return article
    top = main or wrapper
    while True:  # go down as long as one element holds nearly all the text
        inner = max((n for n in top[1] if n[0]), key=_size, default=None)
        if inner is None or inner[0].split(" ")[0] in ("p", "ul", "ol", "table", "blockquote", "pre") or 10 * _size(inner) < 7 * _size(top):
            return top
        top = inner


def _article_slots(wrapper: list) -> set[int]:
    """The slots of a wrapper that hold the article, by their object ids."""
    pages = max((slot[1][0] for slot in _slots(wrapper)), default=0)
    top = _article(wrapper)
    named = top[0].split(" ")[0] == "article"

    def kept(node: list) -> Iterator[list]:
        if not node[0]:
            if named or 10 * node[1][2] < 8 * node[1][1]:  # else a list of links
                yield node
        elif node is top or not _marked(node, True):
            for child in node[1]:
                yield from kept(child)

    found = list(kept(top))
    fixed = {id(s) for s in found if s[1][3] == s[1][4] and s[1][0] >= 4 and 2 * s[1][0] >= pages}
    if 2 * sum(s[1][1] for s in found if id(s) in fixed) >= sum(s[1][1] for s in found):
        fixed = set()  # the pages themselves are copies
    return {id(slot) for slot in found} - fixed


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shape, which of its slots hold the article."""

    @lru_cache(100)
    def learned(wrapper: str) -> tuple[list, set[int]]:
        root = json.loads(wrapper)
        return root, _article_slots(root)

    def follow(node: list, wrapper: list, main: set[int]) -> Iterator[bool]:
        if not node[0]:
            yield id(wrapper) in main
            return
        for i, j in _pairs(node[1], wrapper[1]):
            if i is not None and j is not None:
                yield from follow(node[1][i], wrapper[1][j], main)
            elif i is not None:  # aligned otherwise while the wrapper grew; goes with what stands around it
                near = any(id(slot) in main for slot in _slots(wrapper)) and not (node[1][i][0] and _marked(node[1][i], True))
                yield from (near for _ in _slots(node[1][i]))

    for batch in batches:
        shapes = batch.column("shape").to_pylist()
        choices = [list(follow(json.loads(s), *learned(w))) for s, w in zip(shapes, batch.column("wrapper").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(map(_key, shapes), pa.binary()), pa.array(choices, pa.list_(pa.bool_()))], ["host", "shape_key", "main"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of each page, to `pages` (url, html), replacing a column of that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out.  Character references are decoded; white space within a block
    becomes one space, and so do the ends of blocks.  Pages without text, or whose html is
    null, get an empty one.  Pages without a host are treated as one host's.  Rows may
    repeat, and other columns pass through.
    """
    others = [c for c in pages.columns if c != "text"]
    carried = [F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(others)]  # names of our own, clear of any column's
    hosted = pages.select(*carried, url_host(F.col("url")).alias("host"), F.col("html").alias("page"))
    wrappers, shapes = infer_wrappers(hosted.select("host", F.col("page").alias("html")))
    choices = written(shapes.join(wrappers, "host").mapInArrow(_choices, "host string, shape_key binary, main array<boolean>"), "wrappers")
    read = F.pandas_udf(_read, "shape_key binary, blocks array<string>, slots array<int>")
    seen = hosted.withColumn("read", read("page"))
    joined = seen.join(choices, (seen.host == choices.host) & (seen.read.shape_key == choices.shape_key), "left")
    main = F.filter(F.col("read.blocks"), lambda block, k: F.get("main", F.get("read.slots", k)))
    return joined.select(
        *(F.col(f"_{k}").alias(c) for k, c in enumerate(others)), F.coalesce(F.array_join(main, " "), F.lit("")).alias("text")
    )


def _read(pages: pd.Series) -> pd.DataFrame:
    """The shape of each page, its blocks of text, and the slot in which each block stands."""
    rows = []
    for page in pages:
        shape, slots, blocks = _described(page)
        place = {k: number for number, slot in enumerate(slots) for k in slot}
        rows.append((_key(shape), [b for b, _ in blocks], [place[k] for k in range(len(blocks))]))
    return pd.DataFrame(rows, columns=["shape_key", "blocks", "slots"])
