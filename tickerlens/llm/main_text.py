"""Extract the main text of web pages with a template deduced for each host.

Pages of a host share markup.  An element is known by its path of block
elements and classes.  Elements and texts have occurrence vectors: how often
they stand in each of the host's pages.  Where a text has the vector of its
element, the two recur together, as do a notice or advert on every page.  Such
classes nest: a container in which all texts recur is template as a whole.  In
one that also has text of its own, a recurring text goes only if its element is
set apart by a class; a plain heading that each recipe has belongs to the recipe.

What lies between, outside menus, forms and the like, is the main text.  A text
stands only where its element does, so equal sums mean equal vectors, and a
host of any size is summed before it is shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.url_rules import host_of
from tickerlens.session import cut_lineage

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that hold main text whatever their classes say.
MAIN = frozenset(("article", "body", "main"))
#: Elements that never hold main text, and words of a class, id or role that say so, alone or with words for a place or a box.
OUTSIDE = frozenset("aside button footer form head iframe menu nav select".split())
OUTSIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe""".split())
PLACE_WORDS = frozenset("""area articles bar block bottom box container content inner item items left links list main outer page posts primary right
    secondary section site slot thread top unit user widget wrap wrapper""".split())
#: Blocks that a new one of the same group ends, where the end tag was left out.
CLOSES = {k: group for group in (("p", "h1", "h2", "h3", "h4", "h5", "h6"), ("li",), ("dd", "dt"), ("td", "th"), ("tr",)) for k in group}
#: Distinct pages in which a text of the template stands at least, and its share of the element's occurrences.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.9

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.X | re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile("[a-z]+")


class Block(NamedTuple):
    """A text with its element: the path, whether a class sets it apart, and its number on the page."""

    path: int
    text: str
    classed: bool
    element: int


class Element(NamedTuple):
    """An open element: whether it can hold main text, and whether it lies in the article."""

    name: str
    path: int
    main: bool
    inside: bool
    classed: bool
    number: int


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _surrounding(words: list[str]) -> bool:
    """Whether a class, id or role names something around the main text."""
    return not OUTSIDE_WORDS.isdisjoint(words) and all(w in OUTSIDE_WORDS or w in PLACE_WORDS for w in words)


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page that can be main text, in order, and the parent of each element."""
    open_, parents, parts, blocks, at = [Element("body", 0, True, False, False, 0)], [0], [], [], 0

    def end_block() -> None:
        if parts:
            last = open_[-1]
            text = " ".join(html.unescape("".join(parts)).split()) if last.main else ""
            if text:
                blocks.append(Block(last.path, text, last.classed, last.number))
            parts.clear()

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name in BLOCKS or name in OUTSIDE:
            end_block()
            if m[2]:
                for k in range(len(open_) - 1, 0, -1):
                    if open_[k].name == name:
                        del open_[k:]
                        break
            elif name != "hr":
                if name in CLOSES and open_[-1].name in CLOSES[name]:
                    open_.pop()
                names = [WORD.findall(x) for found in NAMES.findall(m[4] or "") for x in "".join(found).lower().split()]
                around = open_[-1]
                path = _key(f"{around.path}/{name}.{'.'.join(sorted({w for x in names for w in x}))}")
                main = around.main and name not in OUTSIDE and (name != "header" or around.inside) and (
                    name in MAIN or not any(map(_surrounding, names)))
                open_.append(Element(name, path, main, around.inside or name in ("article", "main"), bool(names), len(parents)))
                parents.append(around.number)
    parts.append(page[at:])
    end_block()
    return blocks, parents


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element of a page stands in it (text is null), and each text in that element."""
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [], [])
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = [(b.path, _key(b.text)) for b in text_blocks(page)[0]]
            same = _key(repr(blocks))  # copies of a page count once
            for (path, text), n in (Counter(blocks) + Counter((path, None) for path, _ in blocks)).items():
                for column, value in zip(columns, (host, same, path, text, n)):
                    column.append(value)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "page", "path", "text", "n"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The template texts of each host that has any: host and template, a list of path and text hashes.

    ``pages`` has host and html.
    """
    found = pages.select("host", "html").mapInArrow(_occurrences, "host string, page long, path long, text long, n long")
    sums = cut_lineage(found.groupBy("host", "path", "text", "page").agg(F.max("n").alias("n"))
                       .groupBy("host", "path", "text").agg(F.sum("n").alias("n"), F.count("*").alias("pages"))
                       .where(F.col("pages") >= TEMPLATE_PAGES), "page-elements")
    elements = sums.where("text is null").select("host", "path", F.col("n").alias("all"))
    return (sums.where("text is not null").join(elements, ["host", "path"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("all"))
            .groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("template")))


def main_blocks(page: str, recurring: set[tuple[int, int]]) -> list[str]:
    """The texts of a page that are not template, given what recurs on its host."""
    blocks, parents = text_blocks(page)
    if not recurring:
        return [b.text for b in blocks]
    recurs = [(b.path, _key(b.text)) in recurring for b in blocks]
    # containers with text of their own; the page itself is one only by what stands right in it
    own = {parents[b.element] for b, r in zip(blocks, recurs) if not r}
    for element in [*own]:
        while (element := parents[element]) and parents[element] and element not in own:
            own.add(element)
    return [b.text for b, r in zip(blocks, recurs) if not r or (not b.classed and parents[b.element] in own)]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n".join(main_blocks(page, {(x["path"], x["text"]) for x in template or ()}))
                 for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    ``pages`` has page_id, url and html; other columns are ignored.  Blocks are
    joined by line feeds, white space within a block is one blank.  A null or
    empty page, or one that is all menus and the like, has an empty text.  Pages
    without a host share one template.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    templates = cut_lineage(host_templates(rows), "page-templates")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url string, text string")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return main_texts(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
