"""Main text of web pages: subtrees that recur across a site are removed, then other page furniture.

Each page is parsed once, into blocks of text and hashed element subtrees. Spark counts, for each
host, in how many different surroundings a subtree occurs. Subtrees that recur over a large
share of a host's pages are its template and are deleted from all of them. In what is left, the
kinds and names of elements tell furniture that differs from page to page, such as comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import portions
from quarry.sources.sinks import run_folder, write_table

#: Elements that start and end a block of text; all others are part of the running text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup "
    "option p pre search section select summary table tbody td template tfoot th thead tr ul".split()
)
#: Elements whose content is no article text. A form or fieldset may also be wrapped around a whole page.
FURNITURE = frozenset("aside button datalist dialog footer head header menu nav optgroup option search select template".split())
FORMS = frozenset(("form", "fieldset"))
#: Elements whose content is not markup and no article text.
RAW = frozenset("audio canvas embed iframe math noembed noframes noscript object script style svg textarea title video xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in a class, id or role that mark page furniture.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Marks of elements that never hold an article, however much text they have.
NEVER = frozenset(
    "ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus gdpr promoted respond "
    "sponsor sponsored".split()
)
#: Elements that hold a whole article; templates never delete across them.
WHOLE = frozenset(("article", "main", "body", "html", ""))
#: What an element is: no part of an article, a form, named as furniture, never an article, inside an article element,
#: holding a whole article, a paragraph, shorter than a phrase.
FURNITURE_BIT, FORM, NAMED, NEVER_BIT, MAIN, WHOLE_BIT, PARAGRAPH, SHORT = (1 << i for i in range(8))
#: Words that may stand beside a mark in a longer name, as in "site-header" or "comments-area".
PLACES = frozenset(
    "area bar block bottom box container global inner left links list main outer page primary right secondary section "
    "site sticky top wrap wrapper".split()
)
#: A block of at least so many characters is running text, also outside a paragraph element.
RUNNING = 200
#: Shorter subtrees, such as common headings, may recur on many pages without being a template.
PHRASE = 60
#: Elements that a new element of the key's kind ends.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[a-z0-9]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "parent", "bits", "digest", "parts", "mark", "size", "index")

    def __init__(self, tag: str, parent: "Node | None", bits: int):
        self.tag, self.parent, self.bits = tag, parent, bits
        self.digest, self.parts, self.mark, self.size, self.index = xxhash.xxh3_64(tag), 0, 0, 0, 0


def is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element is no part of an article because of its kind or because it is hidden."""
    return tag in FURNITURE or bool(attributes and tag not in ("html", "body", "main") and HIDDEN.search(attributes))


def naming(tag: str, attributes: str) -> int:
    """Bits for a form and for an element with a class, id or role that is a name for page furniture.

    A name counts as a whole: "sidebar" and "site-header" do, "has-sidebar" does not.
    """
    if not attributes or tag in ("html", "body", "main"):
        return FORM if tag in FORMS else 0
    bits = FORM if tag in FORMS else 0
    for name in " ".join(a or b or c for a, b, c in LABELS.findall(attributes)).lower().split():
        words = WORDS.findall(name)
        if not MARKS.isdisjoint(words) and all(w in MARKS or w in PLACES or w.isdigit() for w in words):
            bits |= NAMED if NEVER.isdisjoint(words) else NAMED | NEVER_BIT
    return bits


def article(texts: list[str], owners: list[int], parents: list[int], bits: list[int], marks: list[int], template: set[int]) -> str:
    """The article's blocks, one to a line: without the site's template first, then without other furniture.

    Elements come after those around them. A form, or an element named as furniture, holds the
    article if it has more than half of the running text that is left and, for the latter, if
    all running text has such a name. Text outside article and main elements goes if these hold
    most of the running text.
    """
    n = len(parents)
    gone = [False] * n
    for i in range(1, n):
        gone[i] = not bits[i] & WHOLE_BIT and (gone[parents[i]] or marks[i] in template)
    out = [False] * n
    named = [False] * n
    for i in range(1, n):
        out[i] = out[parents[i]] or bool(bits[i] & (FURNITURE_BIT | NEVER_BIT))
        named[i] = named[parents[i]] or bool(bits[i] & NAMED)
    left = [(t, o) for t, o in zip(texts, owners) if not gone[o] and not out[o]]

    def running(blocks: list[tuple[str, int]]) -> list[tuple[str, int]]:
        return [(t, o) for t, o in blocks if bits[o] & PARAGRAPH or len(t) >= RUNNING] or blocks

    weights, total, plain = [0] * n, 0, False
    for text, owner in running(left):
        weights[owner] += len(text)
        total += len(text)
        plain = plain or not named[owner]
    for i in range(n - 1, 0, -1):
        weights[parents[i]] += weights[i]
    for i in range(1, n):
        most = 2 * weights[i] > total
        out[i] = out[i] or out[parents[i]] or bool(bits[i] & NAMED and (plain or not most) or bits[i] & FORM and not most)
    left = [(t, o) for t, o in left if not out[o]]
    long = running(left)
    if 2 * sum(len(t) for t, o in long if bits[o] & MAIN) > sum(len(t) for t, _ in long):
        left = [(t, o) for t, o in left if bits[o] & MAIN]
    return "\n".join(t for t, _ in left)


def parse(html: str) -> tuple[list[tuple[str, Node]], list[Node]]:
    """Blocks of text in page order with the element that holds each, and all elements with text, outer ones first."""
    root = Node("", None, WHOLE_BIT)
    top, blocks, nodes, text, opened = root, [], [], [], Counter()

    def flush() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                blocks.append((words, top))
                top.digest.update(words.encode("utf-8", "replace") + b"\0")
                top.parts += 1
                top.size += len(words)

    def close() -> None:
        nonlocal top
        node, top = top, top.parent
        opened[node.tag] -= 1
        if node.parts:
            node.mark = node.digest.intdigest() - 2**63
            top.digest.update(node.digest.digest())
            top.parts += 1
            top.size += node.size
            nodes.append(node)

    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            text.append(html[at:])
            break
        text.append(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        name = NAME.match(html, start + 1)
        if not name:
            if html.startswith(("<!", "<?", "</"), start):
                end = html.find(">", start)
                at = size if end < 0 else end + 1
            else:
                text.append("<")
                at = start + 1
            continue
        rest = REST.match(html, name.end())
        end = rest.end() if rest else html.find(">", name.end()) + 1 or size
        tag, attributes, at = name[0].lower(), html[name.end() : end - 1], end
        if tag[0] == "/":
            tag = tag[1:]
            if tag in BLOCKS:
                flush()
                if opened[tag]:
                    while top.tag != tag:
                        close()
                    close()
        elif tag in RAW:
            if not attributes.endswith("/") and tag not in VOID:
                found = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
                end = html.find(">", found.start()) if found else -1
                at = size if end < 0 else end + 1
        elif tag in BLOCKS:
            flush()
            if top.tag == "p" or top.tag in ENDS.get(tag, ()):
                ends = ENDS.get(tag, set()) | {"p"}
                while top.tag in ends:
                    close()
            if tag not in VOID:
                bits = top.bits & MAIN | naming(tag, attributes) | (FURNITURE_BIT if is_furniture(tag, attributes) else 0)
                bits |= (MAIN if tag in ("article", "main") else 0) | (WHOLE_BIT if tag in WHOLE else 0)
                top = Node(tag, top, bits | (PARAGRAPH if tag == "p" else 0))
                opened[tag] += 1
        elif tag == "br":
            text.append(" ")
    flush()
    while top.parent:
        close()
    root.mark = root.digest.intdigest() - 2**63
    nodes = [root, *reversed(nodes)]
    for i, node in enumerate(nodes):
        node.index = i
        node.bits |= SHORT if node.size < PHRASE else 0
    return blocks, nodes


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host``, the blocks' texts and elements (``owners``), and the elements' ``parents``, ``bits`` and ``marks``.

    An element's mark is the hash of its subtree. The first element stands for the page; its mark
    is equal for copies of a page.
    """
    lists = {"texts": pa.string(), "owners": pa.int32(), "parents": pa.int32(), "bits": pa.int32(), "marks": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "html"):
                found = {name: [] for name in lists}
                for html in part.column("html"):
                    blocks, nodes = parse(html.as_py() or "")
                    found["texts"].append([t for t, _ in blocks])
                    found["owners"].append([n.index for _, n in blocks])
                    found["parents"].append([n.parent.index if n.parent else 0 for n in nodes])
                    found["bits"].append([n.bits for n in nodes])
                    found["marks"].append([n.mark for n in nodes])
                columns = [pa.array(found[name], pa.list_(kind)) for name, kind in lists.items()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), part.column("host"), *columns], ["page_id", "url", "host", *lists]
                )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), host, F.col("html").cast("string"))
    return rows.mapInArrow(
        read,
        "page_id bigint, url string, host string, texts array<string>, owners array<int>, parents array<int>, bits array<int>, "
        "marks array<bigint>",
    )


def articles(joined: DataFrame) -> DataFrame:
    """``page_id, url, text`` from parsed pages with the ``template`` of their host."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("texts", "owners", "parents", "bits", "marks", "template")]
            texts = [article(*(v.as_py() for v in row[:5]), set(row[5].as_py() or ())) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return joined.mapInArrow(write, "page_id bigint, url string, text string")


def site_templates(parsed: DataFrame, share: float, least: int, main_share: float, main_least: int, many: int) -> DataFrame:
    """``host`` and the marks of its recurring subtrees.

    A subtree counts once for each different subtree around it, so copies of an article do not
    make its paragraphs a template. The count is compared with the host's number of different
    pages, as copies add to neither. Outside articles ``many`` surroundings are enough on a host
    of any size, but for phrases. Inside an article a subtree must recur more widely.
    """
    sizes = parsed.select("host", F.col("marks")[0].alias("body")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    has = lambda bits, bit: bits.bitwiseAND(F.lit(bit)) != 0
    subtrees = F.transform(F.arrays_zip("marks", "parents", "bits"), lambda n: F.struct(
        n["marks"].alias("mark"), F.get("marks", n["parents"]).alias("around"), has(n["bits"], MAIN).alias("main"),
        has(n["bits"], SHORT).alias("phrase"), has(n["bits"], WHOLE_BIT).alias("whole"),
    ))
    seen = parsed.select("host", F.explode(subtrees).alias("s")).select("host", "s.*").where("not whole")
    flags = F.max("main").alias("main"), F.max("phrase").alias("phrase")
    seen = seen.groupBy("host", "mark", "around").agg(*flags)
    counts = seen.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n"), *flags).where(F.col("n") >= least)
    wide = F.when(F.col("main"), (F.col("n") >= main_least) & (F.col("n") > main_share * F.col("pages"))).otherwise(
        (F.col("n") > share * F.col("pages")) | ((F.col("n") >= many) & ~F.col("phrase"))
    )
    return counts.join(sizes, "host").where(wide).groupBy("host").agg(F.collect_list("mark").alias("template"))


def main_text(
    pages: DataFrame, share: float = 0.3, least: int = 3, main_share: float = 0.5, main_least: int = 10,
    many: int = 200, broadcast_marks: int = 1_000_000,
) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Blocks stand in page order, one to a line, with character references decoded and single
    spaces. A null or empty page, or one without article text, has an empty text; pages without
    a host share one. Each mark of a template takes ``many`` subtrees of its pages, or a ``share``
    of the number of pages if that is less. Templates are broadcast when all hosts have at most ``broadcast_marks`` marks;
    beyond that the pages are joined by host.
    """
    parsed = write_table(parsed_pages(pages), run_folder(pages.sparkSession, "parsed-pages"))
    templates = write_table(
        site_templates(parsed, share, least, main_share, main_least, many), run_folder(pages.sparkSession, "site-templates")
    )
    marks = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    templates = templates.withColumnRenamed("host", "_host")
    side = F.broadcast(templates) if marks <= broadcast_marks else templates
    # Each page needs only the part of its host's template that it holds.
    own = F.array_intersect("marks", "template").alias("template")
    joined = parsed.join(side, F.col("host") == F.col("_host"), "left")
    joined = joined.select("page_id", "url", "texts", "owners", "parents", "bits", "marks", own)
    return articles(joined).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
