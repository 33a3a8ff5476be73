"""Main text of web pages: site templates and everything around the article are taken out.

A page is parsed into blocks of text. What the markup itself names as something else than the article
(menus, footers, forms, adverts, notices, comments) is left out. Templates that it does not name are
found by repetition: each element subtree around a block is hashed, Spark counts on how many pages
of its host each hash occurs, and subtrees that recur on a large share of its different pages are
deleted. Text inside an article element belongs to no counted subtree, so copies of one article on a
host stay whole, and so do the list items and table cells that many articles have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlink.llm.url_filter import host
from paperlink.llm.workspace import Workspace

#: A subtree found on this share of a host's different pages is part of its template. Hosts may have
#: a few layouts, so it is less than half.
MIN_SHARE = 0.3
#: Fewer pages than this do not show a template, whatever their share.
MIN_PAGES = 10

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, and is never text of the page.
_RAW = "script|style|textarea|title|noscript|template|iframe|svg|object|select|annotation-xml|annotation"
#: Elements that are never part of an article's text.
_ASIDE = frozenset("nav footer aside form button dialog menu label fieldset audio video canvas".split())
_ARTICLE = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle mpadded mphantom merror menclose msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
#: Elements that part words without parting blocks.
_SPACES = frozenset("br mspace mtr mtd".split())
#: Elements that a new one of the same kind, or for p any block, closes.
_CLOSED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words in a class or id that name something else than the article, on elements outside it.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|newsletter|subscribe|popup|modal|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|share|sharing|social|related|recommended|comments?|disqus|replies|respond|pagination|pager|widget|login|signup)(?:$|[\s_-])",
    re.I,
)
#: Inside an article such words may name its own sections (related-work), so only these whole names count.
_NAMES_INSIDE = frozenset(
    "ad ads advert advertisement advertorial sponsored promo newsletter newsletter-signup cookie-notice breadcrumb breadcrumbs navbar pagination comments comment-list "
    "comments-area disqus_thread share-buttons share-links sharing-buttons social-share social-links social-buttons related-posts related-articles related-links related-stories".split()
)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_NAMED = re.compile(r"(?:^|\s)(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ROLE = re.compile(r"(?:^|\s)role\s*=\s*[\"']?([\w-]+)", re.I)
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW})(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*?(?<=[\s\"']))?/>|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>",
    re.S | re.I,
)


class _Element:
    __slots__ = ("tag", "parts", "out", "article", "counted", "blocks")

    def __init__(self, tag: str, parent: _Element | None, attributes: str):
        self.tag, self.parts, self.blocks = tag, [tag], []
        self.article = tag in _ARTICLE or (parent is not None and parent.article)
        self.out = (parent is not None and parent.out) or _left_out(tag, attributes, self.article)
        self.counted = tag not in ("html", "body")


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "head" or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    role = _ROLE.search(attributes)
    names = " ".join(next(filter(None, m), "") for m in _NAMED.findall(attributes))
    named = not _NAMES_INSIDE.isdisjoint(names.lower().split()) if in_article else _NAMES.search(names)
    return bool((role and role[1].lower() in _ROLES) or named or _HIDDEN.search(attributes))


def page_blocks(html: str) -> list[tuple[str, list[int]]]:
    """The page's blocks of text, each with the hashes of the counted subtrees around it."""
    blocks: list[tuple[str, list[int]]] = []
    stack = [_Element("html", None, "")]
    pending: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            top = stack[-1]
            top.parts.append(text)
            if not top.out:
                for element in stack:
                    if element.counted and not top.article:
                        element.blocks.append(len(blocks))
                blocks.append((text, []))

    def close(depth: int) -> None:
        """Close the elements above ``depth``; each passes its hash on to the one around it."""
        while len(stack) > depth:
            element = stack.pop()
            value = xxhash.xxh64_intdigest("\n".join(element.parts)) >> 1
            stack[-1].parts.append(str(value))
            for i in element.blocks:
                blocks[i][1].append(value)

    def start(tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            flush()
            ends = _CLOSED_BY_NEXT.get(tag, ("p",))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag not in _INLINE:
                    break
        elif tag in _SPACES:
            pending.append(" ")
        if tag in _VOID or attributes.endswith("/"):
            return
        element = _Element(tag, stack[-1], attributes)
        if element.out and not stack[-1].out:
            flush()
        stack.append(element)

    def end(tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == tag:
                if tag not in _INLINE or stack[depth].out:
                    flush()
                close(depth)
                return

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            pending.append(html[at : m.start()])
        at = m.end()
        if tag := m[3] or m[6]:
            if m[2] or m[5]:
                end(tag.lower())
            else:
                start(tag.lower(), (m[4] or m[7] or "").strip())
    pending.append(html[at:])
    flush()
    close(1)
    return blocks


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            blocks = [[{"text": t, "inside": i} for t, i in page_blocks(x.as_py() or "")] for x in rows.column("html")]
            rows = rows.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(blocks, _BLOCKS)], [*rows.schema.names, "blocks"])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """(id, url, text) for each row of ``pages``; blocks of text are joined by blank lines.

    A null, empty or textless html gives an empty text. Pages without a host share one. A subtree
    counts once for each different page around it, so exact copies of a page are no template.
    Repeated rows and null ids are allowed; other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "page-text")
    id_type = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    parsed = work.save(rows.mapInArrow(_parse, f"id {id_type}, url string, host string, blocks array<struct<text: string, inside: array<long>>>"), "parsed")
    inside = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b.inside)))
    page = F.xxhash64(F.transform("blocks", lambda b: b.text))
    parsed = parsed.withColumns({"inside": inside, "page": page})
    open_pages = parsed.where(F.size("inside") > 0)
    # Different pages only: copies of one page have the same blocks.
    subtrees = work.save(open_pages.select("host", "page", F.explode("inside").alias("subtree")).distinct(), "subtrees")
    often = work.save(subtrees.groupBy("host", "subtree").count().where(F.col("count") >= min_pages), "often")
    hosts = work.save(parsed.where(F.size("blocks") > 0).select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    template = work.save(often.join(hosts, "host").where(F.col("count") >= min_share * F.col("pages")).select("host", "subtree"), "template")
    deleted = work.save(subtrees.join(template, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("deleted")), "deleted")
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b.inside, F.coalesce("deleted", F.array().cast("array<long>"))))
    cleaned = open_pages.join(deleted, ["host", "page"], "left").select("id", "url", kept.alias("blocks"))
    whole = parsed.where(F.size("inside") == 0).select("id", "url", "blocks")
    text = F.array_join(F.transform("blocks", lambda b: b.text), "\n\n")
    return whole.unionByName(cleaned).select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
