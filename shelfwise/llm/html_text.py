"""Main text of web pages, without what a site repeats on its pages.

Every element is hashed with all it contains. Spark counts on how many pages
of its host each such subtree occurs; subtrees that recur on many pages are
the site's template and are deleted. Elements whose tag, role or class says
that they are not part of an article (navigation, forms, adverts, comments
and so on) go as well, even on hosts with too few pages to count, unless they
wrap the article or most of the page.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import SLICE_BYTES, text_slices
from shelfwise.llm.url_rules import split_url
from shelfwise.sources.catalog import materialize

MIN_PAGES = 5
SURE_PAGES = 20  # for blocks that hold more than half of a page's text

# Elements without content of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
HIDDEN_TAGS = set("""head script style noscript template button select textarea input iframe object svg canvas audio
    video""".split())
# Elements that hold none unless they wrap the article; forms can also wrap a whole page without one.
NOISE_TAGS = set("nav aside footer dialog menu form".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words in a class or id that mark something other than the article.
NOISE_WORDS = set("""ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter
    subscribe signup login share sharing social related recommended comment comments disqus respond replies widget
    pagination pager toolbar skip""".split())
# Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead
    title tr ul""".split())
# Recurring paragraphs inside an article (quotes, licences) belong to it.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt b i em strong a span code td th tr".split())
# A start tag closes these open elements if nothing in the last set lies between.
CLOSES = {**dict.fromkeys(BLOCKS - {"body", "html", "caption", "tbody", "tfoot", "thead", "tr", "li", "dd", "dt"}, {"p"}),
          "li": {"li", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
BARRIERS = set("article aside div section main table ul ol dl blockquote form body td th button".split())


class Element:
    __slots__ = ("tag", "noise", "marked", "parts", "hash", "size")

    def __init__(self, tag: str, noise: bool, marked: bool = False):
        self.tag, self.noise, self.marked, self.parts = tag, noise, marked, []


def _is_hidden(tag: str, attributes: list) -> bool:
    return tag in HIDDEN_TAGS or any(
        name == "hidden" or name == "aria-hidden" and value == "true"
        or name == "style" and re.search(r"display\s*:\s*none", value or "") for name, value in attributes)


def _is_marked(tag: str, attributes: list, in_article: bool) -> bool:
    """Whether tag, role, class or id speak of something other than the article."""
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    for name, value in attributes:
        if name == "role" and value in NOISE_ROLES:
            return True
        if name in ("class", "id") and value and tag not in ("html", "body"):
            if not NOISE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", value.lower())):
                return True
    return False


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#", False)
        self.open = [self.root]

    def handle_starttag(self, tag, attributes):
        closes = CLOSES.get(tag)
        if closes:
            for i in range(len(self.open) - 1, 0, -1):
                inner = self.open[i].tag
                if inner in closes:
                    del self.open[i:]
                elif inner in BARRIERS:
                    break
        in_article = any(e.tag == "article" for e in self.open)
        element = Element(tag, _is_hidden(tag, attributes), _is_marked(tag, attributes, in_article))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _judge_marked(builder.root)
    return builder.root


def _walk(root: Element, noise: bool = False) -> list[Element]:
    """All elements, parents first; what noise holds only if asked for."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting += [part for part in element.parts if not isinstance(part, str) and (noise or not part.noise)]
    return found


def _judge_marked(root: Element) -> None:
    """Make marked elements noise, except those that hold most of the page's
    text or its article; of these, the inner elements are judged. Text in
    links counts only if there is no other, so long menus stay noise."""
    elements = _walk(root)
    if not any(e.marked for e in elements):
        return
    parent = {id(part): e for e in elements for part in e.parts if not isinstance(part, str)}
    own = {id(e): sum(len("".join(part.split())) for part in e.parts if isinstance(part, str)) for e in elements}
    in_link: set[int] = set()
    for e in elements:
        if e.tag == "a" or id(parent.get(id(e))) in in_link:
            in_link.add(id(e))
    if any(size and e not in in_link for e, size in own.items()):
        own.update(dict.fromkeys(in_link, 0))
    size = dict(own)
    for e in reversed(elements[1:]):
        size[id(parent[id(e)])] += size[id(e)]
    for e in elements:
        if 2 * size[id(e)] > size[id(root)] and e.tag not in NOISE_TAGS - {"form"}:
            e.marked = False
    while True:
        clear: set[int] = set()  # no marked element around them, nor themselves marked
        for e in elements:
            if not e.marked and (e is root or id(parent[id(e)]) in clear):
                clear.add(id(e))
        heads = [e for e in elements if e.tag in ("article", "main")]
        free = {e.tag for e in heads if id(e) in clear}
        if "article" in free:
            break
        hidden = [e for e in heads if e.tag == "article" and id(parent[id(e)]) in clear]
        if not hidden and not free:
            outside = sum(own[e] for e in clear)
            hidden = [e for e in heads if size[id(e)] > outside]
        if not hidden:
            break
        # The page has no other article than those in marked elements.
        e = max(hidden, key=lambda e: size[id(e)])
        while e:
            e.marked, e = False, parent.get(id(e))
    for e in elements:
        e.noise = e.marked


def _hash_subtrees(root: Element) -> list[Element]:
    """Hash all subtrees, and return those that can be template: elements
    other than paragraphs that hold some text, but no article."""
    elements = _walk(root, noise=True)
    for element in reversed(elements):
        parts, size = [element.tag], 0
        for part in element.parts if element.tag not in HIDDEN_TAGS else ():
            if isinstance(part, str):
                parts.append(" ".join(part.split()))
                size += len(part)
            else:
                parts.append(part.hash)
                size += part.size
        element.hash = _digest(parts)
        element.size = math.inf if element.tag in ("article", "main") and not element.noise else size
    return [e for e in elements if 0 < e.size < math.inf and e.tag not in PARAGRAPHS]


def _digest(parts: list) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest("\x00".join(map(str, parts)))
    return value - (1 << 64) if value >> 63 else value


def outline(html: str) -> tuple[int, str, list[tuple[int, int, int, bool]]]:
    """A page's hash, the text of its article, where a line feed ends each
    block, and the subtrees that can be template: (hash, start, end, minor),
    the places in that text, and whether it is at most half of the page's."""
    root = parse(html)
    candidates = set(map(id, _hash_subtrees(root)))
    elements = _walk(root)
    inside = [e for e in elements if e.tag == "article"] or [e for e in elements if e.tag == "main"]
    most = root.size if root.size < math.inf else 2 * sum(e.size for e in _walk(root, noise=True) if e.size < math.inf)
    texts, at, blocks = [], 0, []

    # Parts still to be read, the next one last; a tuple ends an element.
    waiting: list = [(root, not inside)]
    chosen = set(map(id, inside))
    while waiting:
        part, wanted = waiting.pop()
        text = ""
        if isinstance(part, str):
            text = re.sub(r"\s+", " ", part)
        elif isinstance(part, tuple):
            part, start = part
            text = "\n" if part.tag in BLOCKS else ""
            if id(part) in candidates:
                blocks.append((part.hash, start, at + len(text) * wanted, 2 * part.size <= most))
        elif part.noise:
            blocks += [(e.hash, at, at, 2 * e.size <= most) for e in _walk(part, noise=True) if id(e) in candidates]
        else:
            wanted = wanted or id(part) in chosen
            waiting.append(((part, at), wanted))
            waiting += [(inner, wanted) for inner in reversed(part.parts)]
            text = "\n" if part.tag in BLOCKS else " " if part.tag in ("br", "td", "th") else ""
        if wanted and text:
            texts.append(text)
            at += len(text)
    return root.hash, "".join(texts), blocks


def cut_template(text: str, blocks: list[tuple[int, int, int]], template: set[int]) -> str:
    """An outline's blocks of text, one on each line, without template."""
    left, at = [], 0
    for start, end in sorted((start, end) for value, start, end in blocks if value in template):
        left.append(text[at:max(at, start)])
        at = max(at, end)
    lines = (" ".join(line.split()) for line in "".join([*left, text[at:]]).split("\n"))
    return "\n".join(line for line in lines if line)


def main_text(html: str, template: set[int]) -> str:
    """The article's blocks of text, one on each line."""
    _, text, blocks = outline(html)
    return cut_template(text, [block[:3] for block in blocks], template)


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_pages: int = MIN_PAGES, sure_pages: int = SURE_PAGES) -> DataFrame:
    """(id, url, text, n_chars): the main text of every page, whole.

    A subtree is template if it occurs on at least min_pages different pages
    of its host, however many the host has, and holds at most half of their
    text. It is then deleted from all of them. Where it holds more than half
    it could be an article that overviews repeat, so it goes only if it is on
    sure_pages others. Pages without a host in their URL count as one host.
    Paragraphs are never taken for template. White space inside a block
    becomes one space. Null, empty or text-free HTML gives an empty text. Ids
    and URLs are carried along as they are.
    """
    host, _ = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("host"),
                        F.col(html_col).alias("html"))
    kind = pages.schema[id_col].dataType.simpleString()
    hashes = pa.list_(pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for html in batch["html"].to_pylist():
                tree, text, blocks = outline(html or "")
                inner = [block[:3] for block in blocks if block[1] < block[2]]
                outer = array("q", [number for block in inner for number in block])
                rows.append((tree, len(inner), sorted({b[0] for b in blocks if b[3]}), sorted({b[0] for b in blocks if not b[3]}),
                             zlib.compress(outer.tobytes() + text.encode())))
            trees, blocks, minor, major, packed = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], batch["host"], pa.array(trees, pa.int64()), pa.array(blocks, pa.int32()),
                 pa.array(minor, hashes), pa.array(major, hashes), pa.array(packed, pa.binary())],
                ["id", "url", "host", "tree", "blocks", "minor", "major", "packed"])

    # Texts are stored compressed, with the places of the blocks in them that
    # can be template.
    outlines = materialize(rows.mapInArrow(
        read, f"id {kind}, url string, host long, tree long, blocks int, minor array<long>, major array<long>, packed binary")
        .withColumn("page", F.xxhash64("host", "tree")).drop("tree"))
    # Copies of a page count once.
    pages_once = outlines.groupBy("page").agg(
        F.max("blocks").alias("blocks"), *[F.first(c).alias(c) for c in ("host", "minor", "major")])
    subtrees = (pages_once.select("host", "page", "blocks", F.explode("minor").alias("hash"), F.lit(True).alias("minor"))
                .union(pages_once.select("host", "page", "blocks", F.explode("major").alias("hash"), F.lit(False).alias("minor"))))
    recurring = (subtrees.filter("minor").groupBy("host", "hash").agg(F.count("*").alias("others"))
                 .filter(F.col("others") >= min_pages))
    templates = (subtrees.filter("blocks > 0").join(recurring, ["host", "hash"]).filter(F.col("minor") | (F.col("others") >= sure_pages))
                 .groupBy("page").agg(F.collect_list("hash").alias("template")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "packed", SLICE_BYTES // 4):
            texts = []
            for packed, blocks, template in zip(*(batch[c].to_pylist() for c in ("packed", "blocks", "template"))):
                data, border = zlib.decompress(packed), 24 * blocks
                outer = array("q", data[:border])
                texts.append(cut_template(data[border:].decode(), list(zip(outer[::3], outer[1::3], outer[2::3])), set(template or ())))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "url", "text", "n_chars"])

    # Only texts that hold such blocks have to meet their templates; all others
    # stay where they are.
    met = outlines.filter("blocks > 0").join(templates, "page", "left")
    alone = outlines.filter("blocks = 0").withColumn("template", F.lit(None).cast("array<long>"))
    return (met.unionByName(alone, allowMissingColumns=True).select("id", "url", "packed", "blocks", "template")
            .mapInArrow(cut, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col))
