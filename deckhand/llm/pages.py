"""Main text of web pages, without what their site repeats on every page."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deckhand.llm.frames import durable, in_slices, read_table, slices
from deckhand.operators.membership import bounded_broadcast

# A comment, a tag with its name and attributes, or a declaration.  In a quoted value, > is no end.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)
                     ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*+>""", re.S | re.X)
# The same for pages with broken quotes: every > is an end.
LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*+)>|<[!?/][^>]*+>", re.S)
TAG_START = re.compile(r"<[a-zA-Z!?/]")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page; it ends at their closing tag.
HIDDEN = frozenset("script style title textarea noscript template svg math iframe object canvas audio video".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby
                   rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th tr figcaption".split())
# An element that opens inside one of its own kind closes it.
SINGLE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("html body article main section div table ul ol dl td th li blockquote form aside nav".split())

MAIN = frozenset(("article", "main"))
# Parts around the article, by element and by what sites call them: one of these words, as a
# whole name or with words for the place or kind of a box.
AROUND = frozenset("nav aside footer form menu dialog button select fieldset".split())
CALLED = re.compile(
    r"""(?:(?:site|page|top|main|global)[-_]?)?
        (?:ads?|advert(?:s|isement|ising)?|sponsor(?:s|ed)?|promo(?:s|tion|tions)?|breadcrumbs?|comments?|replies
          |cookies?|consent|gdpr|newsletter|subscribe|popup|modal|sidebar|related|share|sharing|social|notices?|alerts?
          |toolbar|widgets?|contentinfo|complementary|search|header|footer|nav|navbar|navigation|menu|banner)
        (?:[-_]*(?:area|bar|block|bottom|box|buttons?|container|form|icons|inner|items?|left|links?|list|menu|nav|notice
          |panel|posts|right|section|slot|top|unit|widget|wrap|wrapper|banner|\d+))*""", re.I | re.X)

# A part belongs to the site's template if this share of the different pages of a host hold
# it, and a few more.  The same holds for a section: the pages under one first part of a path.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.1
# Up to so many template parts (8 bytes each) are broadcast; more are joined to their pages.
BROADCAST_PARTS = 1_000_000


class Open(NamedTuple):
    """An element that is not closed yet; ``parts`` hashes its content so far.

    ``called`` is the number of the innermost :class:`Called` element around its content.
    """

    name: str
    around: bool
    main: bool
    article: bool
    called: int
    parts: list[str]
    first_block: int
    first_main: int


class Block(NamedTuple):
    text: str
    around: bool
    main: bool
    called: int


class Called:
    """An element that only its name marks as standing around the article."""

    def __init__(self, outer: int, main: bool) -> None:
        self.outer, self.main, self.chars, self.titles = outer, main, 0, 0


class Part(NamedTuple):
    """An element that is closed: a hash of its content, and the blocks in it."""

    key: int
    first_block: int
    last_block: int


def spare_articles(blocks: list[Block], called: list[Called]) -> list[Block]:
    """Mark what stands in elements with a telling name as around the article.

    Names can mislead: an element that holds most of the text or the page's title stays.
    """
    for element in reversed(called):
        if element.outer >= 0:
            called[element.outer].chars += element.chars
            called[element.outer].titles += element.titles
    total = sum(len(block.text) for block in blocks if not block.around)
    titles = sum(element.titles for element in called if element.outer < 0)
    gone: list[bool] = []
    for element in called:
        has_title = element.titles > 0 and (element.main or titles == 1)
        gone.append(element.outer >= 0 and gone[element.outer] or not has_title and 2 * element.chars <= total)
    return [block._replace(around=True) if block.called >= 0 and gone[block.called] else block for block in blocks]


def parse(html: str, host: str) -> tuple[list[Block], list[Part]]:
    """Blocks of text in page order, and the elements that could belong to a template.

    An article, what holds one, and single paragraphs, headings, rows and the like are never
    listed, since texts quote and copy each other.  An article in another one is a comment.
    The time grows with the length of the page, also if it is malformed.
    """
    blocks: list[Block] = []
    parts: list[Part] = []
    called: list[Called] = []
    stack = [Open("", False, False, False, -1, [host], 0, 0)]
    # Where in the stack elements of each name are, and those that no tag outside of them closes.
    places: defaultdict[str, list[int]] = defaultdict(list)
    scopes = [0]
    mains = 0
    text: list[str] = []

    def flush() -> None:
        nonlocal mains
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            above = stack[-1]
            blocks.append(Block(words, above.around, above.main, above.called))
            above.parts.append(words)
            mains += above.main
            if above.called >= 0:
                called[above.called].chars += len(words)

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].name not in INLINE:
                flush()
            done = stack.pop()
            places[done.name].pop()
            if done.name in SCOPES:
                scopes.pop()
            key = xxh3_64_intdigest("\0".join(done.parts)) >> 1
            stack[-1].parts.append(f"{done.name} {key}")
            own = done.name in PROSE or (done.name in MAIN if done.main else mains > done.first_main)
            if done.name not in INLINE and not own and done.first_block < len(blocks):
                parts.append(Part(xxh3_64_intdigest(f"{host} {done.name} {key}") >> 1, done.first_block, len(blocks)))

    pattern, at, end = TAG, 0, len(html)
    while at < end:
        start = TAG_START.search(html, at)
        tag = start and pattern.match(html, start.start())
        if start and not tag:
            # A quote swallows the rest of the page, or no > follows.  Neither is tried again.
            pattern = LOOSE_TAG
            tag = pattern.match(html, start.start())
        text.append(html[at:tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if places[name]:
                close(places[name][-1])
            elif name not in INLINE:
                flush()
        elif name in HIDDEN:
            closing = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = closing.end() if closing else end
        elif name in EMPTY:
            text.append(" ")
            if name == "hr":
                flush()
        else:
            if name not in INLINE:
                last = max(places[other][-1] if places[other] else 0 for other in SINGLE.get(name, ("p",)))
                if last and last >= scopes[-1]:
                    close(last)
                flush()
            above = stack[-1]
            main = above.main or name in MAIN and not above.around
            comment = name == "article" and above.article
            around = above.around or comment or name in AROUND or name == "header" and not main
            inner = above.called
            if tag[3] and name not in MAIN and name not in ("html", "body"):
                names = " ".join(x for m in NAMES.findall(tag[3]) for x in m).split()
                if any(CALLED.fullmatch(x) and not (main and x.lower() == "header") for x in names):
                    called.append(Called(inner, main))
                    inner = len(called) - 1
            if name == "h1" and inner >= 0:
                called[inner].titles += 1
            places[name].append(len(stack))
            if name in SCOPES:
                scopes.append(len(stack))
            stack.append(Open(name, around, main, above.article or name == "article", inner, [], len(blocks), mains))
    flush()
    close(1)
    return spare_articles(blocks, called), parts


def host_of(url: str | None) -> str:
    """The host in a URL, in lower case; empty for a null or broken one."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def main_text(html: str | None, url: str | None, is_template) -> str:
    """The article's blocks, one on each line.

    Parts for whose keys ``is_template`` is true are deleted first, then what stands
    around the article.  If the page marks its article, only text in it remains.
    """
    blocks, parts = parse(html or "", host_of(url))
    gone = {i for part, template in zip(parts, is_template([p.key for p in parts]), strict=True) if template
            for i in range(part.first_block, part.last_block)}
    marked = any(b.main and not b.around for b in blocks)
    return "\n".join(b.text for i, b in enumerate(blocks) if i not in gone and not b.around and (b.main or not marked))


def section_of(url: str | None) -> str:
    """The first part of a URL's path; empty for a null or broken one."""
    try:
        return urlsplit(url or "").path.strip("/").partition("/")[0]
    except ValueError:
        return ""


def template_parts(pages: DataFrame) -> DataFrame:
    """``key`` of each part that recurs on enough different pages of its host or section.

    Pages with the same blocks are copies and count once.  A single block would not tell
    pages apart, since even the longest can belong to the template.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            groups, keys, digests = [], [], []
            for url, html in zip(batch.column(0), batch.column(1), strict=True):
                url = url.as_py()
                host = host_of(url)
                blocks, parts = parse(html.as_py() or "", host)
                own = {part.key for part in parts}
                digest = xxh3_64_intdigest("\0".join(b.text for b in blocks)) >> 1
                for name in (host, f"{host}/{section_of(url)}"):
                    group = xxh3_64_intdigest(name) >> 1
                    # The group is listed like a part that all of its pages hold.
                    keys += [group, *own]
                    groups += [group] * (len(own) + 1)
                    digests += [digest] * (len(own) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (groups, keys, digests)],
                                             names=["part_of", "key", "page"])

    found = in_slices(pages.select("url", "html")).mapInArrow(run, "part_of long, key long, page long")
    often = durable(found.groupBy("part_of", "key", "page").agg(F.lit(1).alias("one"))
                    .groupBy("part_of", "key").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES))
    groups = often.where("key = part_of").select("part_of", F.col("pages").alias("all_pages"))
    return (often.where("key <> part_of").join(bounded_broadcast(groups), "part_of")
            .where(F.col("pages") >= TEMPLATE_PAGES + TEMPLATE_SHARE * F.col("all_pages")).select("key").distinct())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page: its article without template and surroundings.

    ``pages`` has ``page_id, url, html``; other columns are ignored.  A null or empty page
    has an empty text.  Pages without a host share one template.
    """
    pages = pages.select("page_id", "url", "html")
    templates = durable(template_parts(pages))
    few = templates.count() <= BROADCAST_PARTS
    keys = np.sort(templates.toArrow().column("key").to_numpy()) if few else np.empty(0, np.int64)
    shared = pages.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for row in zip(*batch.columns[1:], strict=True):
                url, html, *own = (value.as_py() for value in row)
                known = np.array(own[0], np.int64) if own else shared.value
                texts.append(main_text(html, url, lambda found, known=known: np.isin(found, known)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    if not few:
        pages = with_templates(pages, templates)
    kinds = dict(pages.dtypes)
    return pages.mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add to each page the template parts that it holds, as an array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [list({part.key for part in parse(html.as_py() or "", host_of(url.as_py()))[1]})
                    for url, html in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["page_id", "keys"])

    held = pages.mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, keys array<long>")
    own = (held.select("page_id", F.explode("keys").alias("key")).join(templates, "key")
           .groupBy("page_id").agg(F.collect_set("key").alias("keys")).withColumnRenamed("page_id", "_id"))
    return pages.join(own, F.col("page_id").eqNullSafe(F.col("_id")), "left").select(
        "page_id", "url", "html", F.coalesce("keys", F.array().cast("array<long>")).alias("keys"))


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
