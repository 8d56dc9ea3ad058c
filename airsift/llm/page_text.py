"""The main text of web pages, by wrappers induced from pages of the same host.

Every page is parsed once into text blocks, each with the path of block elements around it. The tree
of a page's paths is aligned with that of its host's reference page by simple tree matching. A node of
the aligned tree, which is a place and its text, that stands on all pages of the host is
template, even between others of its kind; everything that varies may be content. Only what
alignment leaves open is judged by elements named for menus, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session

# Different pages of a host that must share a node before it counts as template. On fewer, a passage
# that two articles quote couldn't be told from a notice.
LEAST_PAGES = 3

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose whole content is no text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title")
ASIDE_TAGS = frozenset("nav footer aside form header menu button dialog head".split())
# Whole class names, ids and roles of matter beside the article.
ASIDE_NAMES = frozenset(
    "ad ads ad-slot ad-container advert adverts advertisement adsbygoogle banner breadcrumb breadcrumbs comment comments "
    "comment-list comment-form comments-area comments-section consent cookie cookies cookie-banner cookie-notice "
    "cookie-consent complementary contentinfo disclaimer disqus_thread footer site-footer page-footer gdpr header "
    "site-header page-header login masthead menu main-menu modal nav navbar navigation newsletter newsletter-signup notice "
    "notices pagination popup promo related related-posts related-articles replies respond search share sharing "
    "share-buttons sidebar site-sidebar signup social social-share sponsor sponsored subscribe toolbar widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MARKED = frozenset(("article", "main"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*+>"
    r"|<(?P<silent>" + "|".join(SILENT) + r")\b[^>]*+>.*?(?:</(?P=silent)\s*+>|$)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@lru_cache(1 << 14)
def _names(tag: str, attrs: str) -> tuple[str, ...]:
    """The whole names in an element's class, id and role; those of headings say what follows, not what they are."""
    if not attrs or tag in HEADINGS:
        return ()
    return tuple(sorted(set(" ".join(a or b or c for a, b, c in _NAMED.findall(attrs)).lower().split())))


class _Element:
    """A block element with its path and the length of the text inside."""

    __slots__ = ("tag", "above", "path", "names", "size")

    def __init__(self, tag: str, names: tuple[str, ...], above: _Element | None):
        self.tag, self.names, self.above, self.size = tag, names, above, 0
        # Numbers in names differ from page to page.
        name = ".".join([tag, *(n for n in names if not any(c.isdigit() for c in n))]).replace("/", "")
        self.path = f"{above.path}/{name}" if above else name

    def chain(self) -> list[_Element]:
        """The element and all around it, innermost first."""
        found, element = [], self
        while element:
            found.append(element)
            element = element.above
        return found

    def aside(self) -> bool:
        """Whether the element is one for matter beside the article; an article's own header holds its title."""
        inside = self.tag == "header" and any(e.tag in MARKED for e in self.chain())
        return self.tag in ASIDE_TAGS and not inside or not ASIDE_NAMES.isdisjoint(self.names)


def _text_blocks(page: str) -> list[tuple[_Element, str]]:
    """Text blocks in page order with their innermost element, references decoded, white space
    made single. Unclosed and stray tags are forgiven; a paragraph ends at the next block."""
    found: list[tuple[_Element, str]] = []
    stack = [_Element("page", (), None)]
    pieces: list[str] = []
    at = 0

    def close_block():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((stack[-1], text))

    for token in _TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        close_block()
        if token["end"]:
            if any(tag == e.tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "tr", "td", "dt", "dd", "option"):
            stack.pop()
        if tag not in VOID:
            stack.append(_Element(tag, _names(tag, token["attrs"]), stack[-1]))
    pieces.append(page[at:])
    close_block()
    return found


def blocks(page: str) -> list[tuple[str, str, bool]]:
    """``(path, text, candidate)`` of all text blocks of a page in page order.

    A block is no candidate for content if an element around it is one for matter beside the article. Elements
    that hold the article are never taken for such: the longest ``article`` or ``main`` that isn't in one, or,
    on pages that don't mark it, whatever holds most of the text. Pages that mark it give only what is inside.
    """
    found = _text_blocks(page)
    marked: dict[_Element, bool] = {}
    for element, text in found:
        for e in element.chain():
            e.size += len(text)
            if e.tag in MARKED and e not in marked:
                marked[e] = any(x.aside() for x in e.chain())
    if marked:
        article = max(marked, key=lambda e: (not marked[e], e.size))
        holding = set(article.chain())
    else:
        holding = {e for element, _ in found for e in element.chain() if 2 * e.size > found[0][0].chain()[-1].size}

    judged: dict[_Element, bool] = {}
    for element, _ in found:
        if element not in judged:
            chain = element.chain()
            judged[element] = not any(e.aside() for e in chain if e not in holding) \
                and (not marked or any(e.tag in MARKED for e in chain))
    return [(element.path, text, judged[element]) for element, text in found]


def _tree(paths: tuple[str, ...]) -> dict:
    """Nested dicts of elements, in the order of their first text."""
    root: dict = {}
    for path in paths:
        node = root
        for element in path.split("/"):
            node = node.setdefault(element, {})
    return root


def matched(a: dict, b: dict, above_a: str = "", above_b: str = "") -> tuple[int, dict[str, str]]:
    """Simple tree matching: the most pairs of equal elements that keep order and ancestry,
    as their number and as paths of ``a`` with their partners' paths in ``b``."""
    xs, ys = list(a.items()), list(b.items())
    best: list[list[tuple[int, dict]]] = [[(0, {})] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, (x, below_x) in enumerate(xs):
        for j, (y, below_y) in enumerate(ys):
            options = [best[i][j + 1], best[i + 1][j]]
            if x == y:
                size, pairs = matched(below_x, below_y, f"{above_a}{x}/", f"{above_b}{y}/")
                options.append((best[i][j][0] + size + 1, best[i][j][1] | pairs | {above_a + x: above_b + y}))
            best[i + 1][j + 1] = max(options, key=lambda o: o[0])
    return best[-1][-1]


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text``, one row per input row, from the whole page.

    Blocks are joined by one space. Null and empty pages, and pages without content, give an empty text. Pages
    without a host share one wrapper. Nodes count as template if all different pages of a host have them, three at
    least. Where they'd take more than half of a page's content, its host's pages are versions of one
    text, and nothing is taken out. Repeated rows are kept as they are.
    """
    def parse(batches):
        import pyarrow as pa

        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("candidate", pa.bool_())]))
        for batch in batches:
            found = [[dict(zip(("path", "text", "candidate"), b)) for b in blocks(page or "")]
                     for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(found, kind)],
                ["page_id", "url", "host", "blocks"])

    parsed = session.saved(
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
        .withColumn("host", _host(F.col("url"))).mapInArrow(
            parse, "page_id long, url string, host string, blocks array<struct<path:string,text:string,candidate:boolean>>"),
        "page-blocks", compression="zstd")
    template = session.saved(_template(parsed), "templates")

    def size(found: Column) -> Column:
        return F.aggregate(found, F.lit(0), lambda n, b: n + F.length(b["text"]))

    candidates = F.filter("blocks", lambda b: b["candidate"])
    varying = F.filter("content", lambda b: ~F.array_contains("template", _node(b["path"], F.xxhash64(b["text"]))))
    found = parsed.join(template, "host", "left").select("page_id", "url", "template", candidates.alias("content")) \
        .select("page_id", "url", "content", F.when(F.col("template").isNotNull(), varying).alias("varying"))
    chosen = F.when(2 * size(F.col("varying")) >= size(F.col("content")), F.col("varying")).otherwise(F.col("content"))
    return found.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), " ").alias("text"))


def _node(path: Column, text_hash: Column) -> Column:
    """Stands for a text in its place."""
    return F.xxhash64(path, text_hash)


def _template(parsed: DataFrame) -> DataFrame:
    """``host, template``: the nodes, by path and text, that all different pages of a host have."""
    # Texts are only compared here, so their hashes are shuffled in their place.
    parsed = parsed.select("host", "page_id", F.xxhash64("blocks.text").alias("content"), F.transform(
        "blocks", lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["text"]).alias("text"))).alias("blocks"))
    # Copies of a page say nothing about what varies.
    pages = parsed.groupBy("host", "content").agg(F.min("page_id").alias("page_id"))
    several = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    different = parsed.join(pages.select("host", "page_id"), ["host", "page_id"], "left_semi")

    shapes = different.groupBy("host", F.array_distinct("blocks.path").alias("paths")).agg(F.min("page_id").alias("first"))
    reference = shapes.groupBy("host").agg(F.min(F.struct("first", "paths"))["paths"].alias("reference"))

    def align(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for host, paths, reference_paths in zip(*(c.to_pylist() for c in batch.columns)):
                partner = matched(_tree(tuple(paths)), _tree(tuple(reference_paths)))[1]
                rows += [(host, path, partner.get(path, path)) for path in paths]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "slot"])

    slots = shapes.join(reference, "host").select("host", "paths", "reference") \
        .mapInArrow(align, "host string, path string, slot string").groupBy("host", "path").agg(F.min("slot").alias("slot"))
    # Nodes are counted once a page before they are shuffled.
    nodes = different.select("host", F.explode(F.array_distinct("blocks")).alias("n")) \
        .groupBy("host", "n.path", "n.text").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("node", _node(F.col("path"), F.col("text")))
    return nodes.join(slots, ["host", "path"]).groupBy("host", "slot", "text") \
        .agg(F.sum("n").alias("n"), F.collect_set("node").alias("nodes")).join(several, "host") \
        .filter(F.col("n") >= F.col("pages")).groupBy("host").agg(F.flatten(F.collect_list("nodes")).alias("template"))
