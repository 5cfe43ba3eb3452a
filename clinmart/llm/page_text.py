"""Main text of web pages by wrappers that are inferred for each host.

A wrapper is a regular expression without alternatives over a host's page structure: a
sequence of elements, each of them plain, optional or repeated, with text slots at the ends.
Pages of one host are aligned with it one after the other. Elements that match are merged;
neighbours with the same label become a repeated group; an element that only some pages have
becomes optional. A slot stays fixed while all pages hold the same text there. Tasks merge
their own pages first, so a host's wrappers, not its pages, are brought together.

The article or main element is a host's main region if most of the text that changes from page
to page lies there. Other hosts use articles for teasers, if at all: there, a page's text is
every slot that changes, and all of the element that holds most of the change. Elements whose
kind or class marks them as menus, notices, adverts, comments and the like are left out.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.session import new_work_dir

_REGION = "host string, region string, elsewhere boolean, fixed array<string>"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(class|id|role|hidden|itemprop)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, if no element in between belongs to the second set.
_ENDS = {"li": ("li", {"ul", "ol"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th", {"table"}), "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"})}
_DROPPED_TAGS = frozenset("head nav footer aside form button dialog menu".split())
#: Words in a class, id or role that mark page furniture, unless words other than the plain ones below stand beside them.
_PLAIN = frozenset(
    """area article articles bar block body bottom box button buttons card cards col column container content entries entry fixed global group heading
    holder icons inline inner item items js layout left link links list main media mobile more news outer page panel post posts primary reader right row
    secondary section site slot sticky story stories strip text title top ui unit user view wrap wrapper""".split()
)
_FURNITURE = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs
    sidebar footer header masthead cookie cookies consent notice notices popup modal newsletter subscribe subscription signup login search share sharing
    social related recommended comment comments disqus replies reply form contentinfo complementary toolbar pagination pager widget widgets""".split()
)


def page_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. Returns one row per input row: ``page_id``,
    ``url``, ``text`` (blocks in page order with one line feed between, white space inside a block turned into
    one space, character references decoded) and ``region`` (where in the page it lies). Null and empty pages
    have an empty text. Pages without a readable url share one wrapper. Unclosed and stray tags are
    tolerated. A page that lacks its host's main region gives all its text outside page furniture. Repeated rows
    are treated alike, and an empty table gives an empty table.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "page_text")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit("")))
    partial = rows.select("host", "html").mapInArrow(_merge_pages, "host string, wrapper string, part int")
    # Two steps, so that no task gets the wrappers of all tasks for one host.
    some = partial.withColumn("part", F.expr("part % 64")).groupBy("host", "part").applyInArrow(_merge_wrappers, "host string, wrapper string, part int")
    regions = some.groupBy("host").applyInArrow(_main_region, _REGION)
    regions.write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")

    blocks = rows.select("page_id", "url", "host", "html").mapInArrow(_page_blocks, "page_id long, url string, host string, blocks array<struct<path:string,text:string>>")
    found = blocks.join(regions, "host", "left")
    region = F.coalesce("region", F.lit(""))

    def wanted(block: Column) -> Column:
        path = F.concat(F.lit("/"), block["path"], F.lit("/"))
        inside = F.startswith(path, F.when(region != "", F.concat(F.lit("/"), region, F.lit("/"))).otherwise(F.lit("/")))
        # Where articles are not the main region they are teasers.
        teaser = F.col("elsewhere") & path.rlike("/article[./]")
        changes = F.col("elsewhere") & ~F.array_contains("fixed", block["text"])
        return ~teaser & (changes | inside & ((region != "") | ~F.col("elsewhere")))

    inside = F.filter("blocks", wanted)
    chosen = F.when(F.size(inside) > 0, inside).otherwise(F.col("blocks"))
    return found.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text"), "region")


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Each block of text with the labels of the elements around it, and whether it is page furniture."""
    path: list[tuple[str, str, bool]] = []
    held: list[str] = []

    def flush():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield tuple(label for _, label, _ in path[:DEEPEST]), text, bool(path) and path[-1][2]

    def close(kinds: str, barrier: set[str]) -> None:
        names = kinds.split()
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in names:
                del path[i:]
                return
            if path[i][0] in barrier:
                return

    at = 0
    for token in _TOKEN.finditer(page):
        held.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in _INLINE or not tag and not token[1]:
            continue
        if tag == "br" or token[1]:
            held.append(" ")
            continue
        yield from flush()
        if token[2]:
            if any(name == tag for name, _, _ in path):
                close(tag, set())
            continue
        if tag in _VOID:
            continue
        close("p", {"td", "th", "li", "table", "div", "article", "section", "main", "body"} - {tag})
        if tag in _ENDS:
            close(*_ENDS[tag])
        path.append((tag, *_label(tag, token[4], path)))
    held.append(page[at:])
    yield from flush()


def _label(tag: str, attributes: str, path: list[tuple[str, str, bool]]) -> tuple[str, bool]:
    marks, furniture = "", tag in _DROPPED_TAGS
    in_article = any(name in ("article", "main") for name, _, _ in path)
    furniture |= tag == "header" and not in_article
    if attributes and tag not in ("html", "body", "article", "main"):
        for name, *values in _MARKS.findall(attributes):
            value = next((v for v in values if v), "").lower()
            furniture |= name.lower() == "hidden" or any(_names_furniture(one, in_article) for one in value.split())
            if name.lower() == "class":
                marks = "." + re.sub(r"[^a-z]+", "-", value)
    return tag + marks, furniture or bool(path) and path[-1][2]


def _names_furniture(name: str, in_article: bool) -> bool:
    """``ad-box`` does, ``advertising-history`` doesn't; an article's own header belongs to it."""
    words = set(re.findall(r"[a-z]+", name)) - ({"header"} if in_article else set())
    return bool(words & _FURNITURE) and words <= _FURNITURE | _PLAIN


#: Elements nested deeper than this count as part of the one at this depth.
DEEPEST = 40
# A wrapper is [label, form, children, fixed text or None, changing characters]; form is "", "?" or "+".


def _wrapper(page: str) -> list:
    root = ["", "", [], None, 0]
    open_nodes: list[list] = [root]
    before: tuple[str, ...] = ()
    for path, text, furniture in blocks(page):
        if furniture:
            continue
        same = 0
        while same < min(len(path), len(before)) and path[same] == before[same]:
            same += 1
        same = min(same, max(len(path) - 1, 0))
        del open_nodes[same + 1 :]
        for label in path[same:]:
            node = [label, "", [], None, 0]
            open_nodes[-1][2].append(node)
            open_nodes.append(node)
        node = open_nodes[-1]
        node[3], node[4] = text if node[3] is None and not node[4] else None, node[4] + len(text)
        before = path
    return _repeated(root)


def _repeated(node: list) -> list:
    """Fold neighbours with the same label into one repeated group."""
    folded: list[list] = []
    for child in map(_repeated, node[2]):
        if folded and folded[-1][0] == child[0]:
            folded[-1] = [*_aligned(folded[-1], child)[:1], "+", *_aligned(folded[-1], child)[2:]]
        else:
            folded.append(child)
    return [node[0], node[1], folded, node[3], node[4]]


def _aligned(a: list, b: list) -> list:
    """One wrapper that matches what either matches."""
    children: list[list] = []
    left, right = a[2], b[2]
    for kind, i, j, k, m in SequenceMatcher(None, [c[0] for c in left], [c[0] for c in right], False).get_opcodes():
        if kind == "equal":
            children += [_aligned(x, y) for x, y in zip(left[i:j], right[k:m])]
        else:
            children += [[c[0], c[1] or "?", *c[2:]] for c in (*left[i:j], *right[k:m])]
    fixed = a[3] if a[3] == b[3] else None
    return [a[0], a[1] or b[1], _joined(children), fixed, a[4] + b[4]]


def _joined(children: list[list]) -> list[list]:
    """Neighbours with one label stay one group, so a wrapper can't grow with the number of pages."""
    out: list[list] = []
    for child in children:
        if out and out[-1][0] == child[0]:
            merged = _aligned(out[-1], child)
            merged[1] = "+"
            out[-1] = merged
        else:
            out.append(child)
    return out


def _region(node: list) -> dict:
    """Where a host's pages have their text: the main region, and what else counts outside it."""
    total = _changing(node)
    # Where nothing changes, as on a host's only page, all text counts.
    amount = _changing if total else _length
    for kind in ("article", "main"):
        size, path = max(((amount(n), path) for n, path in _elements(node, kind)), default=(0, ()))
        if 2 * size > amount(node):
            return {"region": "/".join(path), "elsewhere": False, "fixed": []}
    root, path = node, []
    while total and (inner := max(node[2], key=_changing, default=None)) and inner[2] and "+" not in inner[1] and _changing(inner) >= 0.6 * total:
        path.append(inner[0])
        node = inner
    return {"region": "/".join(path), "elsewhere": True, "fixed": sorted(set(_fixed(root)))}


def _elements(node: list, kind: str, path: tuple[str, ...] = ()) -> Iterator[tuple[list, tuple[str, ...]]]:
    """Outermost elements of a kind, with their paths."""
    for child in node[2]:
        here = (*path, child[0])
        if child[0].split(".")[0] == kind:
            yield child, here
        else:
            yield from _elements(child, kind, here)


def _fixed(node: list) -> Iterator[str]:
    """Texts that a slot holds on all of at least three pages."""
    if node[3] and node[4] >= 3 * len(node[3]):
        yield node[3]
    for child in node[2]:
        yield from _fixed(child)


def _changing(node: list) -> int:
    return (node[4] if node[3] is None else 0) + sum(map(_changing, node[2]))


def _length(node: list) -> int:
    return node[4] + sum(map(_length, node[2]))


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    merged: dict[str, list] = {}
    part = TaskContext.get().partitionId()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(merged, pa.string()), pa.array([json.dumps(w) for w in merged.values()], pa.string()), pa.array([part] * len(merged), pa.int32())],
            ["host", "wrapper", "part"],
        )

    for batch in batches:
        for host, page in zip(batch.column("host"), batch.column("html")):
            wrapper, host = _wrapper(page.as_py() or ""), host.as_py()
            merged[host] = _aligned(merged[host], wrapper) if host in merged else wrapper
        if len(merged) > 5000:  # bounds the memory of a task that meets many hosts
            yield rows()
            merged.clear()
    yield rows()


def _merge_wrappers(table: pa.Table) -> pa.Table:
    wrappers = [json.loads(w) for w in sorted(table.column("wrapper").to_pylist())]
    merged = wrappers[0]
    for wrapper in wrappers[1:]:
        merged = _aligned(merged, wrapper)
    return pa.table({"host": [table.column("host")[0].as_py()], "wrapper": [json.dumps(merged)], "part": pa.array([0], pa.int32())})


def _main_region(table: pa.Table) -> pa.Table:
    merged = _merge_wrappers(table)
    found = _region(json.loads(merged.column("wrapper")[0].as_py()))
    kinds = (pa.string(), pa.bool_(), pa.list_(pa.string()))
    return pa.table({"host": merged.column("host"), **{name: pa.array([value], kind) for (name, value), kind in zip(found.items(), kinds)}})


def _page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            found = [[{"path": "/".join(p), "text": t} for p, t, furniture in blocks(page.as_py() or "") if not furniture] for page in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), part.column("host"), pa.array(found, kind)], ["page_id", "url", "host", "blocks"])
