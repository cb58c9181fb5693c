"""Main text of web pages, without what a site repeats around it.

Markup comes first: a page is cut into blocks of text, and elements whose name, role or
class says that they hold no main text (menus, adverts, forms, comments) are skipped. If
the page declares its article, only that counts.

What is left of a host's pages is laid end to end, one symbol for each block, and the
suffixes of this stream are sorted. Equal beginnings then lie side by side, which shows the
long runs that different pages share. A block inside such a run is boilerplate. Pages with
the same blocks throughout are copies and count as one. In a declared article a run must be on
most pages of the host: articles quote and copy each other, and that text stays.

Large hosts are dealt to parts with a suffix array each. A page lies in one part only, so
the counts of a run add up over the parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.textbytes import flat, hash_spans, mix, positions, small_batches, whole_groups
from affinity.operators.scale import broadcast_if_small, stored

#: Elements that hold no main text wherever they are, and those that do not outside an article.
SKIPPED = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
OUTER = frozenset(["header"])
#: Words of classes, ids and roles that say the same.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus footer form header menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that start a block, and those that have no end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a sibling of the same kind closes.
CLOSED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = frozenset(["ul", "ol", "dl", "table"])

#: A run is long from this many words on; the start and end of a page count as all but one.
WORDS = 8
#: Pages that must share a run: any, and in declared articles, where half of the host's must too.
PAGES, ARTICLES = 2, 10
#: Pages in one suffix array, about.
PART = 512


#: A comment or declaration, or a tag: its slash, name and attributes.
_MARKUP = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|[\s/"'])(?:(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))|(hidden)(?=[\s=/]|$))""", re.I)
#: Elements whose content is no markup, up to their end tag.
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}

SKIP, PAGE, MAIN, ARTICLE = range(-1, 3)


def _level(tag: str, attributes: str, outer: int) -> int:
    """How surely an element holds the article, from its tag and the level around it."""
    if outer == SKIP or tag in SKIPPED or (tag in OUTER and outer < ARTICLE):
        return SKIP
    level, skipped = (ARTICLE if tag == "article" else MAIN if tag == "main" else PAGE), False
    for name, *value, hidden in _ATTRIBUTE.findall(attributes) if attributes else []:
        name, value = name.lower(), "".join(value).lower()
        if (name, value) in (("itemprop", "articlebody"), ("role", "article")):
            level = ARTICLE
        elif (name, value) == ("role", "main"):
            level = max(level, MAIN)
        elif name != "itemprop":
            words = [set(re.split("[^a-z]+", label)) for label in value.split()]
            skipped |= bool(hidden) or any(w & SKIPPED_NAMES and not w & {"has", "with", "no"} for w in words)
    if skipped and (level == PAGE or outer == ARTICLE) and tag not in ("html", "body"):
        return SKIP
    return max(level, outer)


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """The texts of a page's blocks, and whether markup declares them as its article."""
    found: list[list[str]] = [[], [], []]
    parts: list[str] = []
    names, levels = [""], [PAGE]

    def close_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            found[levels[-1]].append(text)
        parts.clear()

    def close(closed: tuple[str, ...], within: frozenset[str]) -> None:
        """Close the innermost of some elements, unless one of ``within`` lies deeper."""
        for i in range(len(names) - 1, 0, -1):
            if names[i] in closed:
                del names[i:], levels[i:]
                return
            if names[i] in within:
                return

    at = 0
    while at < len(html):
        tag = _MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and levels[-1] != SKIP:
            parts.append(unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        end, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS and parts:
            close_block()
        if end:
            close((name,), frozenset())
            continue
        if name == "br" and levels[-1] != SKIP:
            parts.append(" ")
        if name in BLOCKS:
            close(("p",), BLOCKS)
            if name in CLOSED:
                close(CLOSED[name], LISTS)
        if name in _RAW_END:
            stop = _RAW_END[name].search(html, at)
            at = stop.start() if stop else len(html)
        if name not in VOID:
            levels.append(_level(name, attributes, levels[-1]))
            names.append(name)
    close_block()
    best = max((level for level in (PAGE, MAIN, ARTICLE) if found[level]), default=PAGE)
    return best > PAGE, found[best]


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        pages = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
        blocks = [text for _, texts in pages for text in texts]
        edges = pa.array(np.cumsum([0, *[len(texts) for _, texts in pages]]).astype(np.int32))
        data, offsets = flat(pa.array(blocks, pa.string()))
        keys = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        words = np.array([text.count(" ") + 1 for text in blocks], np.int32)
        lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (blocks or pa.array([], pa.string()), keys, words)]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array([declared for declared, _ in pages]), *lists], ["page_id", "url", "declared", "blocks", "keys", "words"])


def shared_runs(keys: np.ndarray, words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of a stream of blocks by the fewest blocks that make a long run.

    ``pages`` has the number of blocks of each page. Returns for each long run that starts in
    the stream: a key of its blocks, its page, the first block in the page and their number.
    Runs do not reach across pages, whose starts and ends are blocks, too."""
    size = pages + 2
    page, place = np.repeat(np.arange(len(pages)), size), positions(size)
    real = (place > 0) & (place <= np.repeat(pages, size))
    symbols, weight = np.zeros(len(page) + WORDS, np.uint64), np.full(len(page) + WORDS, WORDS - 1)
    symbols[: len(page)] = np.where(place == 0, 1, 2)
    symbols[: len(page)][real], weight[: len(page)][real] = keys, words
    # A suffix is as long as it takes to reach WORDS; the page's end cuts it off.
    total, length, done = np.zeros(len(page), np.int64), np.zeros(len(page), np.int64), np.zeros(len(page), bool)
    suffix = np.zeros((WORDS, len(page)), np.uint64)
    for k in range(WORDS):
        inside = ~done & (place + k < np.repeat(size, size))
        suffix[k] = np.where(inside, symbols[k : k + len(page)], 0)
        total += np.where(inside, weight[k : k + len(page)], 0)
        length += inside
        done |= total >= WORDS
    order = np.lexsort(suffix[::-1])
    order = order[done[order]]
    digest = np.zeros(len(order), np.uint64)
    for symbol in suffix[:, order]:
        digest = mix(digest + symbol + np.uint64(WORDS))
    return digest, page[order], place[order] - 1, length[order]


def _suffix_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The long runs of each part, and on how many of its pages each one is."""
    for table in whole_groups(batches, "part"):
        part = table.column("part").to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))).tolist()
        for low, high in zip(edges[:-1], edges[1:]):
            group = pa.Table.from_batches([table.slice(low, high - low).combine_chunks().to_batches()[0]])
            keys, words, *names = (group.column(c).chunk(0) for c in ("keys", "words", "host", "declared", "copy"))
            size = np.diff(keys.offsets.to_numpy()).astype(np.int64)
            keys, words = keys.flatten().to_numpy().view(np.uint64), words.flatten().to_numpy()
            # Runs as short as possible from their first block on, then back from their last:
            # together they cover every block of a longer run.
            for backwards in (False, True):
                turn = slice(None, None, -1 if backwards else 1)
                run, page, at, length = shared_runs(keys[turn], words[turn], size[turn])
                if backwards:
                    run, page = ~run, len(size) - 1 - page
                    at = size[page] - at - length
                # Equal suffixes are neighbours, in order of their pages. A run's first row tells its pages.
                starts = np.flatnonzero(np.diff(run, prepend=~run[:1]))
                fresh = np.diff(page, prepend=-1) != 0
                fresh[starts] = True
                pages = np.zeros(len(run), np.int64)
                if len(starts):
                    pages[starts] = np.add.reduceat(fresh.astype(np.int64), starts)
                columns = [c.take(pa.array(page)) for c in names] + [pa.array(x) for x in (run.view(np.int64), at, length, pages)]
                yield pa.record_batch(columns, ["host", "declared", "copy", "run", "at", "length", "pages"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url and text, one row per input row.

    Blocks of text stand in page order, one to a line; white space inside them is one space,
    and character references are decoded. A page without main text, or with null html, has
    an empty one. Pages whose url is null or names no host are taken as one host's. Repeated
    pages are copies, so their text stays. An unclosed comment or script reaches to the end of
    its page. Other columns are not read."""
    site = ["host", "declared"]
    kind = pages.schema["page_id"].dataType.simpleString()
    read = pages.select("page_id", "url", "html").mapInArrow(_read_pages, f"page_id {kind}, url string, declared boolean, blocks array<string>, keys array<long>, words array<int>")
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[^/?#]*://([^/?#]*)", 1), F.lit("")))
    read = stored(read.withColumn("host", host).withColumn("copy", F.xxhash64("keys")))

    streams = read.where(F.size("keys") > 0).groupBy(*site, "copy").agg(F.first("keys").alias("keys"), F.first("words").alias("words"))
    streams = stored(streams)
    sizes = broadcast_if_small(stored(streams.groupBy(*site).agg(F.count(F.lit(1)).alias("n"))))
    part = F.xxhash64(*site, F.pmod("copy", F.ceil(F.col("n") / PART)))
    runs = stored(streams.join(sizes, site).withColumn("part", part).drop("n").repartition("part").sortWithinPartitions("part").mapInArrow(
        _suffix_arrays, "host string, declared boolean, copy long, run long, at long, length long, pages long"))

    often = F.when(F.col("declared"), (F.col("pages") >= ARTICLES) & (2 * F.col("pages") > F.col("n"))).otherwise(F.col("pages") >= PAGES)
    repeated = runs.where("pages > 0").groupBy(*site, "run").agg(F.sum("pages").alias("pages")).join(sizes, site).where(often).select(*site, "run")
    covered = runs.join(broadcast_if_small(stored(repeated)), [*site, "run"]).select(*site, "copy", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("block"))
    covered = stored(covered.groupBy(*site, "copy").agg(F.collect_set("block").alias("covered")))
    kept = F.filter("blocks", lambda text, i: F.col("covered").isNull() | ~F.array_contains("covered", i.cast("long")))
    return read.join(broadcast_if_small(covered), [*site, "copy"], "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
