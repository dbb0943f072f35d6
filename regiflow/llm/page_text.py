"""Extract the main text of web pages with wrappers induced per host.

Pages of one host share a few templates. Each frequent layout of a host gives one
typical page, and each page's tree of block elements is aligned with that of the
typical page most like it by simple tree matching: the largest set of node pairs
that keeps labels, ancestors and order. A node of the typical page whose text stays
the same in most pages like it is part of the template; where the text varies, the
node is a slot, and slots are content. Counts over all distinct pages decide this,
since copies of a page repeat its content too; fewer than three distinct pages show
no template.

What the markup itself names needs no statistics: navigation, footers, sidebars,
notices, adverts, forms, scripts and reader comments are left out by element or
class name, also on hosts with a single page, and the text inside ``article`` or
``main`` is content even if a host repeats it. A class name tells only as a whole:
``cookie-notice`` is a notice, ``has-sidebar`` is no sidebar. No class name leaves out
an ``article``, ``main`` or a block around one, save for articles inside an article,
which are its comments or related stories.

Pages meet their host's typical pages and templates in a join. Typical pages of up to
``broadcast_bytes`` in all are broadcast, so the pages stay where they are. Beyond
that, each host is dealt over ``_SALTS`` keys, so one host may hold a third of all pages.

Null or empty HTML gives empty text. Pages without a host are judged by markup
alone. Repeated rows each get their result. Nesting beyond ``_DEPTH`` levels is
treated as that level.
"""

from __future__ import annotations

import bisect
import functools
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiflow.session import work_dir

_SALTS = 16
_DEPTH = 100
# A typical page has at least so many characters, if its layout has such a page.
_TYPICAL = 500
# A layout is frequent if this share of the host's distinct pages has it, and at least so many; the commonest always counts.
_LAYOUT_SHARE, _LAYOUT_PAGES = 0.1, 3
# Pages that share less of their kinds of blocks with the typical page don't decide on its template.
_ALIKE = 0.5
# A node is template if it is the same in this share of the distinct pages like the typical one, and in at least so many.
_CONSTANT_SHARE, _CONSTANT_PAGES = 0.6, 3
# At most so many neighbouring blocks of two pages are compared each with each.
_STRETCH = 16

# Quotes enclose a value only after an equals sign; elsewhere they are stray.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:(?>=\s*(?:\"[^\"]*\"|'[^']*'))|[^>])*+)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORDS = re.compile(r"[a-z]+").findall

_RAW = frozenset("script style textarea title noscript template iframe svg math object".split())
_FOREIGN, _UNENDING = frozenset(("svg", "math")), frozenset("script style textarea title".split())
_BLOCKS = frozenset(
    "html body div section article main header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption address form fieldset details summary hr head button select".split()
)
_LEFT_OUT = frozenset("nav footer aside form button select head".split())
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner sponsored promo cookie cookies consent notice notices comment comments sidebar menu nav navigation "
    "navbar breadcrumb breadcrumbs footer share sharing social related newsletter subscribe contentinfo complementary".split()
)
_CONTENT = frozenset(("article", "main"))
# Left out by element unless they hold the content: some sites wrap the whole page in a form.
_WRAPPERS = frozenset(("form",))
# An open element that ends when one of these begins.
_ENDS = {"p": _BLOCKS, "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr"))}


class Node:
    """A block element: its label (name and class), own text, blocks inside, and place in the page."""

    __slots__ = ("name", "label", "depth", "children", "parts", "left_out", "content", "at", "_key")

    def __init__(self, name: str, label: str, parent: Node | None, left_out: bool):
        self.name, self.label, self.children, self.parts, self.at, self._key = name, label, [], [], 0, None
        self.depth = parent.depth + 1 if parent else 0
        self.left_out = left_out
        self.content = name in _CONTENT or bool(parent and parent.content)

    @property
    def text(self) -> str:
        """Texts between the inner blocks, with white space made one space."""
        return "\n".join(t for kind, t in self.blocks() if kind is None)

    @property
    def key(self) -> int:
        """Equal for blocks with the same markup names and text throughout. Asked for once the page is parsed."""
        if self._key is None:
            self._key = hash((self.label, *(p if isinstance(p, str) else p.key for p in self.parts)))
        return self._key

    def blocks(self):
        """Own texts (None, text) and inner blocks (node, "") in page order."""
        run = []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
                continue
            if text := " ".join("".join(run).split()):
                yield None, text
            run = []
            if part is not None:
                yield part, ""


def _is_named_left_out(tokens: list[str]) -> bool:
    """Whether a class, ID or role consists of telling words only."""
    return any((words := _NAME_WORDS(token)) and _LEFT_OUT_NAMES.issuperset(words) for token in tokens)


def _keep_around_content(open_blocks: list[Node]) -> None:
    """Keep the blocks around an ``article`` or ``main`` that were left out by class name or as a wrapper."""
    for node in open_blocks:
        if node.name not in _LEFT_OUT - _WRAPPERS and node.name != "header":
            node.left_out = False


def parse(page: str | None) -> Node:
    """The tree of block elements; inline elements only add their text to the block around them."""
    stack, page, end = [Node("", "", None, False)], page or "", 0
    position, skip_to = 0, None
    while match := _TOKEN.search(page, position):
        if match.start() > end:
            stack[-1].parts.append(html.unescape(page[end : match.start()]))
        position = end = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            if name in _BLOCKS and any(n.name == name for n in stack):
                while stack.pop().name != name:
                    pass
        elif name in _RAW:
            skip_to = None if name in _FOREIGN and attributes.endswith("/") else re.compile(rf"</{name}\s*>", re.I).search(page, end)
            # What has no end tag holds nothing, but for elements whose text is never markup: they reach to the end.
            position = end = skip_to.end() if skip_to else len(page) if name in _UNENDING else end
        elif name == "br":
            stack[-1].parts.append(" ")
        elif name in _BLOCKS:
            while name in _ENDS.get(stack[-1].name, ()):
                stack.pop()
            tokens = [t for value in _NAMES.findall(attributes) for t in value.lower().split()] if attributes else []
            left_out = name in _LEFT_OUT or name == "header" and not stack[-1].content or name not in ("html", "body") and _is_named_left_out(tokens)
            if name == "main" or name == "article" and not any(n.name == "article" for n in stack):
                left_out = False
                _keep_around_content(stack)
            node = Node(name, " ".join((name, *(w for t in tokens for w in _NAME_WORDS(t)))), stack[-1], left_out)
            stack[-1].parts.append(node)
            stack[-1].children.append(node)
            if name != "hr" and node.depth < _DEPTH:
                stack.append(node)
    if end < len(page):
        stack[-1].parts.append(html.unescape(page[end:]))
    return stack[0]


def _walk(root: Node) -> Iterator[Node]:
    """All nodes in page order."""
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        yield node
        open_nodes.extend(reversed(node.children))


def nodes(root: Node) -> list[Node]:
    """All nodes in page order, numbered."""
    found = [*_walk(root)]
    for at, node in enumerate(found):
        node.at = at
    return found


def _landmarks(xs: list[Node], ys: list[Node], mark: str) -> list[tuple[int, int]]:
    """Places of blocks with the same ``mark`` that no other block on their side has: the longest run of them in the same order."""
    once = []
    for side in (xs, ys):
        marks = [getattr(n, mark) for n in side]
        count = Counter(marks)
        once.append({m: i for i, m in enumerate(marks) if count[m] == 1})
    ends, last, before = [], [], {}
    for m, i in once[0].items():
        if (j := once[1].get(m)) is not None:
            at = bisect.bisect_left(ends, j)
            ends[at : at + 1], last[at : at + 1] = [j], [(i, j)]
            before[i, j] = last[at - 1] if at else None
    found, pair = [], last[-1] if last else None
    while pair:
        found.append(pair)
        pair = before[pair]
    return found[::-1]


def _stretches(xs: list[Node], ys: list[Node], marks: tuple[str, ...] = ("key", "label")) -> Iterator[tuple[list[Node], list[Node]]]:
    """Both lists in matching stretches of at most ``_STRETCH`` blocks: cut at equal blocks, then at unique labels, then evenly."""
    n = -(-max(len(xs), len(ys)) // _STRETCH)
    if n <= 1 or not marks:
        for k in range(n):
            yield xs[len(xs) * k // n : len(xs) * (k + 1) // n], ys[len(ys) * k // n : len(ys) * (k + 1) // n]
        return
    i0 = j0 = 0
    for i, j in [*_landmarks(xs, ys, marks[0]), (len(xs), len(ys))]:
        yield from _stretches(xs[i0:i], ys[j0:j], marks[1:])
        if i < len(xs):
            yield [xs[i]], [ys[j]]
        i0, j0 = i + 1, j + 1


def _align_blocks(xs: list[Node], ys: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The largest matching of two lists of blocks that keeps their order, and its pairs."""
    best, matched = [[0] * (len(ys) + 1)], {}
    for i, x in enumerate(xs):
        row, above = [0], best[-1]
        for j, y in enumerate(ys):
            value = max(above[j + 1], row[j])
            if x.label == y.label:
                matched[i, j] = found = align(x, y)
                value = max(value, above[j] + found[0])
            row.append(value)
        best.append(row)
    pairs, i, j = [], len(xs), len(ys)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += matched[i, j][1]
    return best[-1][-1], pairs


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the size of the largest matching of two trees with equal labels at the root, and its pairs.

    Equal texts count as one further node, so a repeated block meets its own copy. Long lists of blocks are matched
    in stretches between the blocks that both have, so time grows with a page's blocks and not with their square.
    """
    if a.key == b.key:
        pairs = [*zip(_walk(a), _walk(b))]
        return 2 * len(pairs), pairs
    size, pairs = 1 + (a.text == b.text), [(a, b)]
    for xs, ys in _stretches(a.children, b.children):
        inner, found = _align_blocks(xs, ys)
        size += inner
        pairs += found
    return size, pairs


def block_paths(root: Node) -> Counter[int]:
    """How often each path of labels leads to a block, outside of what is left out or inside ``article`` and ``main``."""
    found, open_nodes = Counter(), [(root, 0)]
    while open_nodes:
        node, above = open_nodes.pop()
        path = zlib.crc32(node.label.encode(), above)
        found[path] += 1
        if not node.content:
            open_nodes.extend((n, path) for n in node.children if not n.left_out)
    return found


def layouts(page: str | None) -> list[int]:
    """Fingerprints of the page's kinds of blocks, and of these with their numbers."""
    paths = sorted(block_paths(parse(page)).items())
    return [xxhash.xxh3_64_intdigest(np.array(p, dtype=np.int64).tobytes()) >> 1 for p in ([p for p, _ in paths], paths)]


@functools.lru_cache(maxsize=256)
def _typical(pages: tuple[str, ...]) -> list[tuple[Node, Counter[int]]]:
    """The trees of a host's typical pages, with their nodes numbered throughout, and their block paths."""
    found, first = [], 0
    for page in pages:
        root = parse(page)
        for node in (numbered := nodes(root)):
            node.at += first
        first += len(numbered)
        found.append((root, block_paths(root)))
    return found


def _share(a: Counter[int] | set[int], b: Counter[int] | set[int]) -> float:
    size = Counter.total if isinstance(a, Counter) else len
    return size(a & b) / size(a | b)


def _most_alike(root: Node, pages: tuple[str, ...]) -> tuple[Node, float]:
    """The typical page that shares most kinds of blocks with the page, then most blocks, and the share of kinds."""
    own = block_paths(root)
    shares = [(_share(set(own), set(paths)), _share(own, paths)) for _, paths in _typical(pages)]
    best = max(range(len(shares)), key=shares.__getitem__)
    return _typical(pages)[best][0], shares[best][0]


def same_nodes(page: str | None, typical: list[str] | None) -> list[int]:
    """A negative number for the typical page most like this one, then the places of its nodes whose text the page repeats.

    Empty if no typical page is like this one.
    """
    if not page or typical is None or not len(typical):
        return []
    root = parse(page)
    other, alike = _most_alike(root, tuple(typical))
    return [-1 - other.at, *(b.at for a, b in align(root, other)[1] if a.text and a.text == b.text)] if alike >= _ALIKE else []


def main_text(page: str | None, typical: list[str] | None, template: list[int] | None) -> str:
    """Content blocks in page order, one a line."""
    root = parse(page)
    constant = set()
    if typical is not None and template is not None and len(template):
        fixed = set(map(int, template))
        constant = {id(a) for a, b in align(root, _most_alike(root, tuple(typical))[0])[1] if b.at in fixed and a.text == b.text}
    lines, open_blocks = [], [root.blocks()]
    owners = [root]
    while open_blocks:
        node, text = next(open_blocks[-1], (None, None))
        if text is None:
            open_blocks.pop()
            owners.pop()
        elif node is None:
            if owners[-1].content or id(owners[-1]) not in constant:
                lines.append(text)
        elif not node.left_out:
            open_blocks.append(node.blocks())
            owners.append(node)
    return "\n".join(lines)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _layouts(page: pd.Series) -> pd.Series:
    return pd.Series([layouts(p) for p in page], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _same(page: pd.Series, typical: pd.Series) -> pd.Series:
    return pd.Series([same_nodes(p, t) for p, t in zip(page, typical)], dtype=object)


@F.pandas_udf(T.StringType())
def _extract(page: pd.Series, typical: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([main_text(*row) for row in zip(page, typical, template)], dtype=object)


def _typical_pages(hosted: DataFrame) -> DataFrame:
    """``_host`` and ``_typical``: for each host of three or more distinct pages, one page of each frequent layout."""
    spark = hosted.sparkSession
    path = work_dir(spark, "page-layouts")
    # Short pages come last.
    order = F.struct((F.length("html") < _TYPICAL).alias("short"), F.length("html").alias("length"), F.xxhash64("html").alias("page"))
    hosted.where("_host <> '' and html is not null").select("_host", order.alias("_page"), _layouts("html").alias("_layouts")).distinct().write.parquet(path)
    described = spark.read.schema("_host string, _page struct<short boolean, length int, page long>, _layouts array<long>").parquet(path)
    found = described.select("_host", "_page", F.explode("_layouts").alias("_layout")).groupBy("_host", "_layout").agg(F.count("*").alias("n"), F.min("_page").alias("_page"))
    sizes = described.groupBy("_host").agg(F.count("*").alias("_pages")).where(F.col("_pages") >= _CONSTANT_PAGES)
    commonest = found.groupBy("_host").agg(F.min(F.struct(-F.col("n"), "_page")).alias("first")).join(sizes, "_host").select("_host", "first._page.page")
    frequent = found.where(F.col("n") >= _LAYOUT_PAGES).join(sizes, "_host").where(F.col("n") >= _LAYOUT_SHARE * F.col("_pages")).select("_host", "_page.page")
    path = work_dir(spark, "typical-page-keys")
    commonest.unionByName(frequent).distinct().write.parquet(path)
    chosen = spark.read.schema("_host string, page long").parquet(path)
    return hosted.select("_host", "html", F.xxhash64("html").alias("page")).join(chosen, ["_host", "page"], "left_semi").groupBy("_host").agg(F.sort_array(F.collect_set("html")).alias("_typical"))


def extract_text(pages: DataFrame, broadcast_bytes: int = 32_000_000) -> DataFrame:
    """``pages`` (``url`` and ``html``) with the column ``text``."""
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.drop("text").withColumn("_host", F.coalesce(host, F.lit("")))
    path = work_dir(spark, "typical-pages")
    _typical_pages(hosted).write.parquet(path)
    typical = spark.read.schema("_host string, _typical array<string>").parquet(path)
    few = (typical.agg(F.sum(F.octet_length(F.array_join("_typical", "")))).first()[0] or 0) <= broadcast_bytes

    def meet(rows: DataFrame, by_host: DataFrame) -> DataFrame:
        if few:
            return rows.join(F.broadcast(by_host), "_host", "left")
        salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("_salt")
        return rows.withColumn("_salt", F.pmod(F.xxhash64("html"), F.lit(_SALTS))).join(by_host.select("*", salts), ["_host", "_salt"], "left").drop("_salt")

    met = meet(hosted, typical)
    same = met.where("_typical is not null").select("_host", F.xxhash64("html").alias("_page"), _same("html", "_typical").alias("_nodes")).distinct()
    # A plain explode filters out empty arrays beforehand, for which Spark would align each page twice.
    counts = same.select("_host", F.get("_nodes", F.lit(0)).alias("_like"), F.explode_outer("_nodes").alias("_node")).groupBy("_host", "_like", "_node").count()
    # The typical page's own number counts once for each page like it.
    seen = counts.groupBy("_host", "_like").agg(F.max("count").alias("_pages"), F.collect_list(F.struct("_node", "count")).alias("_seen"))
    constant = lambda s: (s["_node"] >= 0) & (s["count"] >= F.greatest(F.lit(_CONSTANT_PAGES), _CONSTANT_SHARE * F.col("_pages")))
    nodes_found = F.transform(F.filter("_seen", constant), lambda s: s["_node"])
    template = seen.groupBy("_host").agg(F.flatten(F.collect_list(nodes_found)).alias("_template"))
    return meet(met, template).withColumn("text", _extract("html", "_typical", "_template")).drop("_host", "_typical", "_template")
