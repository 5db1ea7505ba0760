"""Main text of web pages with a site style tree.

The pages of a host are merged into one tree: a node is a container element, or a paragraph with a
class, with its class and id, under its parents. What a node says on each page is reduced to a digest.
A node whose digests hardly vary over many different pages has low entropy, so it is furniture of the
site: menus, notices, link lists. Elements whose presentation already says that they are no content
(navigation, forms, adverts, comments and so on) have no importance from the start. An article element
always has full importance, but the branches inside it are judged like all others. Branches of low
importance are removed from each page; the rest is its text.

Inside an article, names say less, as authors and site generators take them from the text. There, a
furniture name in a class is a hint that holds until the tree has seen the element on enough pages, and
headings and elements within a line are not judged by name. Adverts, comments and related links differ from
page to page as articles do, so the tree cannot tell them: their class decides, or an id that is just such a
name, unless the element opens with a heading, where the id may come from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.session import ship_package

#: A node counts as furniture if its entropy is below this share of the largest possible one ...
LEAST_IMPORTANCE = 0.3
#: ... over at least this many pages of the host.
LEAST_PAGES = 10
#: Parts into which the pages of each host are dealt, since one host can hold much of a crawl.
_PARTS = 64

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body center details div dl fieldset figure footer form header main menu nav "
                        "ol section table ul".split())
_FURNITURE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select "
                       "style svg template textarea title".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Furniture that says something else on each page.
_VARYING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promoted related replies reply respond "
    "sponsor sponsored".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
_NAMES = re.compile(r"[^a-z]+")
#: Ends the name of a node inside an article that its class hints to be furniture.
_HINT = "?"
#: The nodes that every page has: the page itself, and its article, which has no parents, so that nothing around
#: the article counts against it.
_PAGE, _ARTICLE = 0, 1


class _Element(NamedTuple):
    """An open element of the page."""

    tag: str
    furniture: bool
    article: bool  # is or lies inside an article
    node: int
    paragraph: int  # place of the paragraph that a new block ends, 0 if there is none


class _Page(HTMLParser):
    """Collects the page's blocks of text, each with its node of the style tree.

    Nodes are numbered, parents first, and know only their parent, so that memory grows with the page
    and not with its depth.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [_PAGE, _ARTICLE]
        self.names = ["page", "article"]  # a digest of the names from the top down to the node
        self.numbers: dict[tuple[int, str], int] = {}
        self.open = [_Element("", False, False, _PAGE, 0)]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[tuple[bool, bool, int, list[str]]] = []
        self.new_block = True
        # The open element that only its id calls furniture, until its first text
        self.by_id: _Element | None = None

    def _node(self, parent: int, name: str) -> int:
        number = self.numbers.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.parents.append(parent)
            digest = xxhash.xxh3_128_hexdigest(f"{self.names[parent]}>{name}".encode("utf-8", "surrogatepass"))
            self.names.append(digest + name[-1:] if name.endswith(_HINT) else digest)
        return number

    def _close_from(self, place: int) -> None:
        self.open_tags.subtract(element.tag for element in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.new_block = True
            if self.open[-1].paragraph:
                self._close_from(self.open[-1].paragraph)
        if tag in _VOID:
            return
        if tag in _HEADINGS and self.open[-1] is self.by_id:  # the id comes from the heading
            self.open[-1] = self.by_id._replace(furniture=False)
        _, furniture, article, node, paragraph = self.open[-1]
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        marked = not article and (tag in ("article", "main") or given.get("role") in ("article", "main"))
        named = hinted = by_id = False
        if not marked and tag not in ("html", "body", "article", "main"):
            if not article:
                named = not _FURNITURE_NAMES.isdisjoint(_NAMES.split(names))
            elif tag not in _HEADINGS and tag not in _INLINE:
                words = _NAMES.split((given.get("class") or "").lower())
                named = not _VARYING_NAMES.isdisjoint(words)
                hinted = not (named or _FURNITURE_NAMES.isdisjoint(words))
                by_id = (given.get("id") or "").lower() in _VARYING_NAMES
        if marked:
            article, node = True, _ARTICLE
        elif tag in _CONTAINERS or hinted or tag == "p" and given.get("class"):
            node = self._node(node, f"{tag}.{'.'.join(filter(None, _NAMES.split(names)))}{_HINT if hinted else ''}")
        furniture = (furniture or tag in _FURNITURE or tag == "header" and not article
                     or named or tag not in ("html", "body", "article", "main")
                     and (given.get("role") or "") in _FURNITURE_ROLES)
        if tag == "p":
            paragraph = len(self.open)
        elif tag in _CONTAINERS:
            paragraph = 0
        self.open.append(_Element(tag, furniture or by_id, article, node, paragraph))
        self.open_tags[tag] += 1
        if by_id and not furniture:
            self.by_id = self.open[-1]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.new_block = True
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close_from(at)
                break
            if tag in _INLINE and self.open[at].tag not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.new_block:
            _, furniture, article, node, _ = self.open[-1]
            self.blocks.append((furniture, article, node, []))
            self.new_block = False
        self.blocks[-1][3].append(data)
        if not data.isspace():
            self.by_id = None

    def content(self) -> list[tuple[bool, int, str]]:
        """(in an article, node, text) of each block with text that is no furniture, in page order."""
        blocks = ((article, node, " ".join("".join(parts).split()))
                  for furniture, article, node, parts in self.blocks if not furniture)
        return [block for block in blocks if block[2]]


def _parsed(html: str) -> _Page:
    page = _Page()
    page.feed(html)
    page.close()
    return page


def main_text(html: str, unimportant: frozenset[str] = frozenset(), important: frozenset[str] = frozenset()) -> str:
    """The page's text without furniture and without the given unimportant nodes of the style tree.

    Nodes that their class hints to be furniture are left out too, unless they are among the important ones.
    If the page marks its article, only that counts; an article of nothing but such nodes stays whole.
    """
    page = _parsed(html)
    removed: list[bool] = []
    for node, name in enumerate(page.names):
        removed.append(node > _ARTICLE and removed[page.parents[node]] or name in unimportant
                       or name.endswith(_HINT) and name not in important)
    content = page.content()
    articles = [block for block in content if block[0]]
    kept = [text for _, node, text in articles or content if not removed[node]]
    return " ".join(kept or [text for _, _, text in articles])


def _digest(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts).encode("utf-8", "surrogatepass")) >> 1


def node_contents(html: str) -> list[tuple[str, int, int]]:
    """(node, page digest, content digest) of every node with content.

    A node's content is the sum of its texts' hashes, so children add theirs to the parent's. The page
    digest covers the article for nodes inside it, and the whole page for others.
    """
    page = _parsed(html)
    content = page.content()
    said = [0] * len(page.names)
    inside = [False, True] + [False] * (len(page.names) - 2)
    for _, node, text in content:
        said[node] += xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) | 1
    for node in range(_ARTICLE + 1, len(said)):
        inside[node] = inside[page.parents[node]]
    for node in range(len(said) - 1, _ARTICLE, -1):
        said[page.parents[node]] += said[node]
    whole, article = _digest([text for _, _, text in content]), _digest([block[2] for block in content if block[0]])
    return [(page.names[node], article if inside[node] else whole, said[node] % (1 << 63))
            for node in range(_ARTICLE + 1, len(said)) if said[node]]


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) for the nodes outside and inside articles; ``pages`` has host and html.

    Importance is the entropy of the node's contents over the host's pages as a share of its maximum.
    Pages that say the same count once, and so do pages with the same article for the nodes inside it:
    a text is no furniture because its page was met many times.
    """
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *found) for host, html in zip(batch["host"], batch["html"]) for found in node_contents(html)]
            yield pd.DataFrame(rows, columns=["host", "node", "page", "content"])

    counted = (pages.filter("host is not null and html is not null")
               .mapInPandas(nodes, "host string, node string, page long, content long").distinct()
               .groupBy("host", "node", "content").agg(F.count("*").alias("n")))
    return (counted.groupBy("host", "node")
            .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
            .withColumn("importance", F.when(F.col("pages") < 2, 1.0).otherwise(
                (F.log("pages") - F.col("repeated") / F.col("pages")) / F.log("pages"))).drop("repeated"))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """All columns of ``pages`` except the HTML, plus ``text``: each page's main text, empty if none.

    Null pages give an empty text. Pages without a host in their address are cleaned by presentation
    alone. Repeated pages stay repeated. An input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    keyed = pages.select(F.when(host != "", host).alias("host"), F.col(html).alias("html"),
                         F.pmod(F.xxhash64(url, html), F.lit(_PARTS)).alias("part"),
                         F.struct(*[name for name in pages.columns if name not in (html, "text")]).alias("row"))
    low = F.col("importance") < LEAST_IMPORTANCE
    judged = (style_tree(keyed.select("host", "html"))
              .filter((F.col("pages") >= LEAST_PAGES) & (low | F.col("node").endswith(_HINT)))
              .groupBy("host").agg(F.collect_list(F.when(low, F.col("node"))).alias("low"),
                                   F.collect_list(F.when(~low, F.col("node"))).alias("high"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1)).cast("array<bigint>"))))

    @F.pandas_udf("string")
    def text(sources: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
        return pd.Series([main_text(source or "", *(frozenset(() if nodes is None else nodes) for nodes in judgement))
                          for source, *judgement in zip(sources, lows, highs)], dtype=object)

    return keyed.join(judged, ["host", "part"], "left").select("row.*", text("html", "low", "high").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
