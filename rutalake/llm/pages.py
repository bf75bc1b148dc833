"""Main text of web pages: parts that a site repeats on many of its pages are removed.

Every container element of a page's main part gets a hash of its subtree.
Containers that recur on many different pages of one host are the site's
template.  Navigation, adverts, forms and the like also go by the element's
name, class or id, as a host with few pages shows no recurrence.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage

#: Different pages of a host that must hold an equal subtree before it counts as template: so many at least, and
#: this share of all the host's different pages, as in a large site short lists and tables recur by chance.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.01

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text; the first ones hold running text and are never template alone.
_RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption caption tr".split())
_MAIN = frozenset(["article", "main"])
_CONTAINERS = frozenset("address details div dl fieldset figure header ol section table tbody thead ul".split())
_BLOCKS = _RUNNING | _CONTAINERS | _MAIN | {"body", "hr"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without main text, wherever they stand.
_DROPPED = frozenset(
    "head title script style template noscript iframe object svg nav menu footer aside form button select textarea dialog".split())
#: Classes and ids that mark the same parts in general elements.  They count as a whole: "search" and
#: "search-form" do, but not "search-engines", an id made from a title, nor "comments-open", a state of the page.
_MARKED = re.compile(
    r"ads?|adverts?|advertisements?|advertising|sponsor(ed|s)?|promo(s|ted|tions?)?|banner|cookies?|consent|gdpr|notice|notification|alert|"
    r"popup|modal|overlay|newsletter|subscribe|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|social|related|"
    r"recommended|comments?|disqus|replies|respond|footer|site-?(header|footer|nav)|page-?(header|footer)|masthead|login|search|"
    r"(ads?|advert|banner)[-_]+(banner|box|container|slot|unit|wrapper)|cookies?[-_]+(banner|bar|consent|notice|popup)|"
    r"newsletter[-_]+(box|form|signup)|(share|sharing|social)[-_]+(bar|buttons?|icons|links|share)|(related|recommended)[-_]+(articles|links|posts|stories)|"
    r"comments?[-_]+(area|form|list|section)|(nav|menu)[-_]+(bar|links|list|menu)|(search|login)[-_]+(bar|box|form)|"
    r"(sidebar|footer)[-_]+(links|menu|nav|widgets?)", re.IGNORECASE)
#: An element of these names ends an open one of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Element:
    __slots__ = ("name", "drops", "main", "parts", "subtree", "spare")

    def __init__(self, name: str, drops: int, main: bool, subtree: int | None, spare: int):
        self.name, self.drops, self.main, self.subtree, self.spare, self.parts = name, drops, main, subtree, spare, [name]


#: How an element drops its text: not, but for an article in it, or wholly.
_KEEPS, _BUT_ARTICLE, _WHOLLY = range(3)


class _Page(HTMLParser):
    """Blocks of text (main, text, numbers of the containers around it, spare), and a hash for each container.

    ``spare`` numbers the articles inside marked elements.  Such an article can
    be a teaser beside the page's own text, or the page's article in an oddly
    marked wrapper; ``own_blocks`` tells them apart.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.hashes, self.has_main = [], [], False
        self._has_article, self._spares = False, 0
        self._open, self._text = [_Element("", _KEEPS, False, None, 0)], []
        self.feed(html)
        self.close()
        self._leave(1)

    def own_blocks(self) -> list[tuple]:
        """The main part's blocks, with spare articles if the page has no other and they are one or all there is."""
        own = [b for b in self.blocks if not b[3] and (b[0] or not self.has_main)]
        if self._has_article or own and self._spares != 1:
            return own
        return [b for b in self.blocks if b[3] or b[0] or not self.has_main]

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            last = self._open[-1]
            around = [e.subtree for e in self._open if e.subtree is not None and e.spare == last.spare]
            self.blocks.append((last.main, text, around, last.spare))
            self._open[-1].parts.append(text)

    def _leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self._open) > depth:
            if self._open[-1].name in _BLOCKS:
                self._flush()
            element = self._open.pop()
            digest = xxhash.xxh64_hexdigest("\0".join(element.parts))
            if element.spare == self._open[-1].spare:
                self._open[-1].parts.append(digest)
            if element.subtree is not None:
                self.hashes[element.subtree] = int(digest, 16) - (1 << 63)

    def parse_comment(self, at: int, report: bool = True) -> int:
        """A comment without an end goes on to that of the page."""
        end = super().parse_comment(at, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_html_declaration(self, at: int) -> int:
        """Declarations, known or not, end at the next ``>`` or with the page."""
        if self.rawdata.startswith("<!--", at):
            return self.parse_comment(at)
        end = self.parse_bogus_comment(at, 0)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, name: str, attributes: list) -> None:
        above = self._open[-1]
        if name in _BLOCKS or name in _DROPPED:
            self._flush()
            if name in _BLOCKS and name not in _CLOSES or name == "p":
                self._end_open({"p"})
            if name in _CLOSES:
                self._end_open(_CLOSES[name])
            above = self._open[-1]
        if name in _VOID:
            self._text.append(" " if name == "br" else "")
            return
        titled = name in _HEADINGS or above.name in _HEADINGS  # its id is made from the title
        marks = " ".join(value or "" for key, value in attributes if key in ("class", "role") or key == "id" and not titled).split()
        drops, spare = above.drops, above.spare
        if name in _DROPPED and name != "form" or name == "header" and not above.main:
            drops = _WHOLLY
        elif name == "form" or name not in ("html", "body") and any(map(_MARKED.fullmatch, marks)):
            drops = max(drops, _BUT_ARTICLE)
        starts = name in _MAIN or "main" in marks and name != "body"
        if starts and drops == _BUT_ARTICLE:
            if name != "article":
                drops = _KEEPS
            elif not any(e.name == "article" and not e.drops for e in self._open):
                self._spares += 1
                drops, spare = _KEEPS, self._spares
        main = not drops and (above.main or starts)
        self.has_main |= main and not spare
        self._has_article |= main and not spare and name == "article"
        container = name in _CONTAINERS and not drops
        if container:
            self.hashes.append(0)
        self._open.append(_Element(name, drops, main, len(self.hashes) - 1 if container else None, spare))

    def _end_open(self, names: set[str]) -> None:
        """End an open element of ``names`` that no container separates from here."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].name in names:
                self._leave(depth)
                return
            if self._open[depth].name in _BLOCKS or self._open[depth].name in _DROPPED:
                return

    def handle_endtag(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].name == name:
                self._leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].drops:
            self._text.append(data)


PARTS = "struct<blocks:array<struct<text:string,around:array<long>>>,containers:array<long>>"


def page_parts(html: Column) -> Column:
    """Blocks of a page's main part with the hashes of the containers around each, and all those hashes.

    The main part is what ``article`` or ``main`` elements hold, or the body if
    there are none.  NULL and empty pages have no blocks.
    """
    block = pa.struct({"text": pa.string(), "around": pa.list_(pa.int64())})

    @F.arrow_udf(PARTS)
    def parse(pages: pa.Array) -> pa.Array:
        rows = []
        for html in pages:
            page = _Page(html.as_py() or "")
            blocks = [{"text": text, "around": [page.hashes[i] for i in around]}
                      for _, text, around, _ in page.own_blocks()]
            rows.append({"blocks": blocks, "containers": sorted({h for b in blocks for h in b["around"]})})
        return pa.array(rows, pa.struct({"blocks": pa.list_(block), "containers": pa.list_(pa.int64())}))

    return parse(html)


def host(url: Column) -> Column:
    """The host of a URL in lower case, ``""`` if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text`` instead of html: the main text's blocks, one to a line.

    A container counts once for all pages with equal main text, so copies of a
    page do not make its content a template.  Pages without URL share a host.
    """
    folder = run_folder(pages.sparkSession, "pages")
    parsed = stage(pages.select("page_id", "url", page_parts(F.col("html")).alias("parts")).select(
        "page_id", "url", "parts.*", F.monotonically_increasing_id().alias("row")), "parsed", folder)
    parsed = parsed.withColumn("host", host(F.col("url")))
    plain = parsed.where(F.size("containers") == 0)
    framed = parsed.where(F.size("containers") > 0)
    held = framed.select("row", "host", F.explode("containers").alias("container"))
    # The NULL container stands for the page itself, so its count is the number of the host's pages.
    counts = stage(parsed.select("host", F.xxhash64("blocks.text").alias("content"), F.explode(
        F.concat("containers", F.array(F.lit(None).cast("long")))).alias("container")).distinct().groupBy("host", "container").count().where(
        F.col("count") >= TEMPLATE_PAGES), "counts", folder)
    sizes = counts.where("container is null").select("host", F.col("count").alias("pages"))
    template = counts.where("container is not null").join(sizes, "host").where(
        F.col("count") >= TEMPLATE_SHARE * F.col("pages")).select("host", "container")
    found = held.join(template, ["host", "container"]).groupBy("row").agg(F.collect_set("container").alias("template"))
    own = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["around"], F.col("template")))
    rest = framed.join(found, "row", "left").select("page_id", "url", own.alias("blocks"))
    return plain.select("page_id", "url", "blocks").unionByName(rest).select(
        "page_id", "url", F.array_join("blocks.text", "\n").alias("text"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
