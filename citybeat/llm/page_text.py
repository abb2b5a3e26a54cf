"""Main text of web pages by wrapper induction.

Pages of one host and layout are filled-in copies of a template.  Every page's
tree is aligned with that of one reference page of its layout; a place in the
tree that holds the same text on most pages, while these differ elsewhere,
belongs to the template, a place whose text varies is a slot for content.  What
a page has in its slots, outside menus, forms, adverts and the like, is its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.llm.page_tree import Node, blocks, main_part, matched, outline, parse
from citybeat.llm.tables import read_table, stored

# Text at one place is template when it is the same on more than half of the
# different articles there, and these are at least so many.
MIN_PAGES = 4
PAGES = "page_id bigint, url string, html string, host string, layout bigint"
TEMPLATE = ["host", "layout"]


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by an empty line in page order.  The text is empty
    for a null page and for one without main text.  Pages without a host are
    treated as one host's.  Further columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         host(F.col("url")).alias("host")).mapInArrow(_with_layout, PAGES)
    fixed = stored(template_texts(pages), "template-texts")
    return pages.join(fixed, TEMPLATE, "left").select("page_id", "url", "html", "reference", "fixed").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")


def template_texts(pages: DataFrame) -> DataFrame:
    """``host, layout, reference, fixed``: each template's reference page, and its places with the hashes of their texts."""
    references = stored(pages.where(F.trim("html") != "").groupBy(*TEMPLATE)
                        .agg(F.min_by("html", F.xxhash64("html")).alias("reference")), "reference-pages")
    # Copies of one article say nothing about a template, so each different article counts once.
    seen = stored(pages.select(*TEMPLATE, "html").join(references, TEMPLATE).mapInArrow(
        _aligned, "host string, layout bigint, place int, text bigint, article bigint").distinct(), "aligned-texts")
    constant = (_most_common(seen, "place").where((F.col("n") >= MIN_PAGES) & (F.col("most") * 2 > F.col("n")))
                .select(*TEMPLATE, "place", "text"))
    # Edited copies of one article agree at most places; pages of a template only at few.
    agreeing = stored(seen.join(constant, [*TEMPLATE, "place", "text"])
                      .select(*TEMPLATE, "article", F.col("place").alias("fixed_at")).distinct(), "agreeing-pages")
    # Places at which the same pages agree are compared with all others once, by the first of them.
    same_pages = Window.partitionBy(*TEMPLATE, "digest", "digest_2")
    fixed = (agreeing.groupBy(*TEMPLATE, "fixed_at")
             .agg(F.bit_xor(F.xxhash64("article")).alias("digest"), F.bit_xor(F.xxhash64("article", F.lit(2))).alias("digest_2"))
             .select(*TEMPLATE, "fixed_at", F.min("fixed_at").over(same_pages).alias("first")))
    firsts = agreeing.join(fixed.where("fixed_at = first"), [*TEMPLATE, "fixed_at"]).select(*TEMPLATE, "article", "first")
    compared = stored(_most_common(seen.join(firsts, [*TEMPLATE, "article"]), "first", "place")
                      .select(*TEMPLATE, "first", "place", (F.col("most") - 1).alias("alike"), (F.col("n") - 1).alias("n")), "compared-places")
    every = compared.groupBy(*TEMPLATE, "first").agg(F.sum("alike").alias("all_alike"), F.sum("n").alias("all_n"),
                                                     F.count(F.lit(1)).alias("places"))
    apart = (fixed.withColumnRenamed("fixed_at", "place").join(every, [*TEMPLATE, "first"]).join(compared, [*TEMPLATE, "first", "place"])
             .where("places > 1 AND (all_alike - alike) * 2 <= all_n - n").select(*TEMPLATE, "place"))
    return (constant.join(apart, [*TEMPLATE, "place"]).groupBy(*TEMPLATE)
            .agg(F.collect_list(F.struct("place", "text")).alias("fixed")).join(references, TEMPLATE)
            .select(*TEMPLATE, "reference", "fixed"))


def _most_common(seen: DataFrame, *place: str) -> DataFrame:
    """The most common text of each place, on how many pages it is (``most``), and how many there are (``n``)."""
    return (seen.groupBy(*TEMPLATE, *place, "text").agg(F.count(F.lit(1)).alias("pages")).groupBy(*TEMPLATE, *place)
            .agg(F.max_by("text", "pages").alias("text"), F.max("pages").alias("most"), F.sum("pages").alias("n")))


def _with_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = [_hash(outline(parse(page))) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, pa.int64())],
                                         names=["page_id", "url", "html", "host", "layout"])


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class _Reference:
    """A reference page, which gives the places of other pages' elements."""

    def __init__(self, source: str):
        self.source, self.tree = source, parse(source)
        self.number = {id(node): i for i, node in enumerate(_all(self.tree))}

    def places(self, page: Node) -> dict[int, int]:
        return {id(b): self.number[id(a)] for a, b in matched(self.tree, page)}


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a page that the reference page has too: its place there and its text."""
    reference = None
    for batch in batches:
        rows = []
        for name, layout, page, source in zip(*(c.to_pylist() for c in batch.columns)):
            if reference is None or source != reference.source:
                reference = _Reference(source)
            own = parse(page)
            at = reference.places(own)
            article = _hash("\n".join(text for part in main_part(own) for _, text in blocks(part)))
            rows += [(name, layout, at[id(node)], _hash(text), article) for node, text in blocks(own) if id(node) in at]
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         names=["host", "layout", "place", "text", "article"])


def _all(tree) -> Iterator:
    waiting = [tree]
    while waiting:
        node = waiting.pop()
        if not isinstance(node, str):
            yield node
            waiting.extend(node.children)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reference = None
    for batch in batches:
        texts = []
        for page, source, fixed in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            own = parse(page)
            found = [block for part in main_part(own) for block in blocks(part)]
            if fixed:
                if reference is None or source != reference.source:
                    reference = _Reference(source)
                at, fixed = reference.places(own), {(f["place"], f["text"]) for f in fixed}
                found = [(node, text) for node, text in found if (at.get(id(node)), _hash(text)) not in fixed]
            texts.append("\n\n".join(text for _, text in found))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def page_main_texts(spark: SparkSession, table_root: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, table_root, "pages"))
