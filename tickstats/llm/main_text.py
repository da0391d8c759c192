"""Main text of web pages, with each site's template removed.

A site repeats its template on page after page. The first pass hashes the element
subtrees of every page, and Spark counts on how many different pages of a host
each hash occurs. The second pass extracts the text and leaves out

- elements that are never part of an article by their tag (menus, forms,
  scripts), or by the words of their class, id or role (`cookie-notice`);
- subtrees that recur on many pages of the host, and on a share of them that
  ordinary content doesn't reach by chance. Menus and footers count too, so a
  block that only some pages mark as such is known on the others.

If a page has an article or main element, only that counts. Nothing inside it is
taken for template because it recurs, since articles are quoted and copied too;
pages with the same content count once.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

#: A subtree on at least this many different pages of a host, and this share of them, is template.
PAGES, SHARE = 10, 0.05
BROADCAST_ROWS = 500_000

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = "script|style|noscript|template|svg|iframe|object|textarea|title|select|math|canvas|audio|video"
DROPPED = set("nav footer aside form button dialog menu datalist".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
CONTENT = {"article", "main"}
#: Words in a class, id or role that mark menus, sidebars, notices, adverts, comments and the like.
CHROME = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer
    disqus dropdown footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup
    promo promoted promotion recommended related replies responses search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription teaser toolbar widget""".split())

TOKEN = re.compile(rf"""(?isx) <!--.*?(?:-->|\Z) | <(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)> | <(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*+)(?P<rest2>[^>]*+)>""")
#: A comment or raw element without its end goes on to the end of the page.
UNCLOSED = re.compile(rf"(?is)<!--(?!.*-->\Z)|<({RAW})\b(?!.*</\1\s*>\Z)")
NAMED = re.compile(r"""(?is)(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Open elements that a new one of the same group closes.
CLOSES = {"li": ("ul", "ol"), "dd": ("dl",), "dt": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}


def _is_chrome(tag: str, rest: str, within: bool) -> bool:
    if tag in DROPPED or tag == "header" and not within:
        return True
    if tag in CONTENT and not within or tag in ("html", "body") or "=" not in rest:
        return False
    words = {w.lower() for found in NAMED.findall(rest) for part in found for w in WORDS.findall(part)}
    return not words.isdisjoint(CHROME) or "header" in words and not within


class _Page:
    """One pass over a page: text blocks of the article, and hashes of the subtrees that could be template."""

    def __init__(self, source: str, templates: set[int] | None = None):
        self.source, self.templates = source, templates or ()
        self.blocks: list[tuple[str, bool]] = []
        self.hashes: list[int] = []
        self.pending: list[str] = []
        self.open: list[tuple[str, int, int, bool]] = []  # tag, start, blocks before, left out
        self.left_out = self.within = 0
        self.has_content = False
        self._read()

    def _flush(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.blocks.append((text, self.within > 0))
            self.pending.clear()

    def _close(self, end: int) -> None:
        tag, start, before, dropped = self.open.pop()
        if tag in BLOCKS:
            self._flush()
        if dropped:
            self.left_out -= 1
        if tag in CONTENT and not dropped and not self.left_out:
            self.within -= 1
        elif tag in BLOCKS and tag not in ("html", "body") and not self.within:
            own = xxhash.xxh64_intdigest(self.source[start:end].encode("utf-8", "replace")) - (1 << 63)
            holds_content = self.has_content and any(inside for _, inside in self.blocks[before:])
            if not holds_content:
                self.hashes.append(own)
                if own in self.templates:
                    del self.blocks[before:]

    def _read(self) -> None:
        at, end = 0, self.source.rfind(">") + 1  # what follows the last tag is text, so no open tag is searched for its end
        for token in TOKEN.finditer(self.source, 0, end):
            if token.start() > at and not self.left_out:
                self.pending.append(html.unescape(self.source[at:token.start()]))
            at = token.end()
            if at == end and UNCLOSED.match(token[0]):
                at = len(self.source)
            tag = (token["tag"] or token["tag2"] or "").lower()
            if not tag:
                continue
            if tag in BLOCKS:
                self._flush()
            if token["end"] or token["end2"]:
                depth = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
                while depth is not None and len(self.open) > depth:
                    self._close(token.end() if len(self.open) == depth + 1 else token.start())
                continue
            if tag in VOID:
                if not self.left_out:
                    self.pending.append(" ")
                continue
            if tag in CLOSES or tag in BLOCKS:  # a block ends an open paragraph, an item the one before it
                same = {"dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, (tag,)) if tag in CLOSES else ("p",)
                for k in range(len(self.open) - 1, -1, -1):
                    name = self.open[k][0]
                    if name in same:
                        while len(self.open) > k:
                            self._close(token.start())
                        break
                    if name in CLOSES.get(tag, ()) or tag not in CLOSES and name in BLOCKS:
                        break
            rest = token["rest"] or token["rest2"] or ""
            if tag in ("td", "th") and not self.left_out:
                self.pending.append(" ")
            dropped = _is_chrome(tag, rest, self.within > 0)
            if tag in CONTENT and not dropped and not self.left_out:
                self.within += 1
                self.has_content = True
            self.open.append((tag, token.start(), len(self.blocks), dropped))
            self.left_out += dropped
        if at < len(self.source) and not self.left_out:
            self.pending.append(html.unescape(self.source[at:]))
        self._flush()
        while self.open:
            self._close(len(self.source))

    def text(self) -> str:
        return "\n".join(text for text, inside in self.blocks if inside or not self.has_content)


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [_Page(source or "") for source in batch.column(1).to_pylist()]
        content = [xxhash.xxh64_intdigest(p.text().encode("utf-8", "replace")) - (1 << 63) for p in pages]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(content, pa.int64()),
                                          pa.array([[None, *sorted(set(p.hashes))] for p in pages], pa.list_(pa.int64()))],
                                         ["host", "page", "content", "subtrees"])


def page_subtrees(pages: DataFrame) -> DataFrame:
    """`host`, `page` (a hash of host and source), `content` (a hash of the text) and `subtree`, for columns host and html.

    Every page also has a row with a null subtree, which stands for the page itself.
    """
    hashed = pages.select("host", "html", F.xxhash64("host", "html").alias("page"))
    found = hashed.mapInArrow(_hash_subtrees, "host string, page long, content long, subtrees array<long>")
    return found.select("host", "page", "content", F.explode("subtrees").alias("subtree"))


def site_templates(subtrees: DataFrame, pages_at_least: int = PAGES, share_at_least: float = SHARE) -> DataFrame:
    """`host` and `subtree` of everything that recurs on at least so many different pages of a host and so large a share of them."""
    counts = (subtrees.select("host", "content", "subtree").distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages"))
              .where(F.col("pages") >= pages_at_least).checkpoint())
    hosts = counts.where("subtree IS NULL").select("host", F.col("pages").alias("host_pages"))
    return (counts.where("subtree IS NOT NULL").join(hosts, "host").where(F.col("pages") >= share_at_least * F.col("host_pages"))
            .select("host", "subtree"))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text",
                      broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """All rows and columns of `pages` but the html, with the main text added (or replaced).

    Character references are decoded and white space inside a block becomes one
    space; blocks follow in page order, one a line. A null or empty page has no
    text. Pages without a URL count as one host. Up to `broadcast_rows` templates
    are broadcast; if there are more, each page is joined with its own.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    subtrees = page_subtrees(pages.select(host.alias("host"), F.col(html_column).alias("html")))
    templates = site_templates(subtrees).checkpoint()
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    rows = pages.select(F.col(html_column).alias("_html"), host.alias("_host"), *(F.col(f"`{c}`") for c in kept))
    known = None
    if templates.count() <= broadcast_rows:
        table: dict[str, set[int]] = {}
        for row in templates.toLocalIterator():
            table.setdefault(row["host"], set()).add(row["subtree"])
        known = spark.sparkContext.broadcast(table)
        rows = rows.withColumn("_own", F.lit(None).cast("array<long>"))
    else:
        own = (subtrees.join(templates, ["host", "subtree"]).groupBy(F.col("page").alias("_page"))
               .agg(F.collect_set("subtree").alias("_own")))
        rows = rows.withColumn("_page", F.xxhash64("_host", "_html")).join(own, "_page", "left")
    rows = rows.select("_html", "_host", "_own", *(F.col(f"`{c}`") for c in kept))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, hosts, own = (batch.column(k).to_pylist() for k in range(3))
            texts = [_Page(s or "", known.value.get(h) if known else set(o or ())).text() for s, h, o in zip(sources, hosts, own)]
            yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(texts, pa.string())], names=[*kept, text_column])

    return rows.mapInArrow(extract, StructType([*rows.schema.fields[3:], StructField(text_column, StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
