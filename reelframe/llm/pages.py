"""Extract the main text of web pages.

The text outside of articles is read as one stream of words per page.  A suffix array of
each host's streams, dealt over the cluster by the first eight words of every suffix,
brings together equal runs of words; those found on more than one page of the host are
boilerplate, where pages with equal streams count as one.  A page with an article has that as its main text; any other page keeps the
runs that are its own.  Parts that are marked as menus, adverts, comments and the like
never count as main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.exchange import Places, covered, once_a_text, packed_schema, parts_of, received_texts, repeated_windows, send_texts, sent_windows
from reelframe.llm.spans import BYTE_VALUE, mix, span_hashes, text_slices, window_hashes, word_bounds
from reelframe.llm.tables import stored, table

RUN = 8
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S)
UNREAD = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "select", "object"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = {"br", "img", "input", "meta", "link", "source", "wbr", "hr", "col", "area", "base", "embed", "param", "track"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
MARKED = re.compile(r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|comments?|share|social|related|newsletter|subscribe|popup|modal|footer|complementary|contentinfo)(?![a-z])", re.I)
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", "main"}  # their classes tell what else the page has, as in "has-sidebar"
COMMENTS = re.compile(r"(?:class|id)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:comments?|comments-area|comment-(?:list|body))(?![^\s\"'>])", re.I)  # each may be an article of its own
OUTSIDE, DOUBTFUL, INSIDE = range(3)
UNMARKED, NAMED, ASIDES = range(3)


def blocks(page: str) -> Iterator[tuple[str, int, int]]:
    """The text blocks of a page in order: (text, whether in an article, whether marked as an aside).

    A class, id or role of an article or of what is around it may as well describe the
    layout or the topic, so it marks no article; such an article is DOUBTFUL.
    """
    open_tags: list[tuple[str, int, int]] = []
    parts: list[str] = []
    state, at = (OUTSIDE, UNMARKED), 0

    def block() -> Iterator[tuple[str, int, int]]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield (text, *state)

    while found := TAG.search(page, at):
        parts.append(html.unescape(page[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in UNREAD and not found[1]:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name == "br":
            parts.append(" ")
        marked = UNMARKED
        if name in ASIDE - {"form"} or name == "header" and not state[0] or found[3] and name not in WHOLE and COMMENTS.search(found[3]):
            marked = ASIDES
        elif name == "form" or found[3] and name not in WHOLE and MARKED.search(found[3]):
            marked = NAMED  # some sites put the whole page into a form
        if name in INLINE and not marked and not (found[1] and any(t[0] == name for t in open_tags)):
            continue
        yield from block()
        if found[1]:
            if any(t[0] == name for t in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name in {"p", "li"} and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            inside, aside = open_tags[-1][1:] if open_tags else (OUTSIDE, UNMARKED)
            aside = max(aside, marked)
            if name in ARTICLE:
                outermost = not inside or name == "article" and all(t[0] != "article" for t in open_tags)
                inside = max(inside, DOUBTFUL if aside else INSIDE)
                if outermost and aside == NAMED:
                    aside = UNMARKED
            open_tags.append((name, inside, aside))
        state = open_tags[-1][1:] if open_tags else (OUTSIDE, UNMARKED)
    parts.append(html.unescape(page[at:]))
    yield from block()


def _split(page: str) -> tuple[str | None, str, str]:
    """The article of a page (None if there is none), and the unmarked and marked text outside of it, a line for each block.

    If all articles are doubtful and there is unmarked text besides, either may be the main
    text, so both count as text outside of articles.
    """
    found = list(blocks(page))
    unmarked = [(text, inside) for text, inside, aside in found if not aside]
    levels = {inside for _, inside in unmarked}
    least = INSIDE + 1 if levels == {OUTSIDE, DOUBTFUL} else DOUBTFUL
    article = [text for text, inside in unmarked if inside >= least]
    return "\n\n".join(article) if article else None, "\n".join(text for text, inside in unmarked if inside < least), "\n".join(text for text, _, aside in found if aside)


def _parsed(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Per page: id, url, and its text as ``article``, ``plain`` and ``marked``."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_split(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(list(c), pa.string()) for c in zip(*out, strict=True))], ["id", "url", "article", "plain", "marked"]) if out else batch.slice(0, 0)

    return rows.where("html <> ''").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, article string, plain string, marked string")


def _own_runs(outside: DataFrame) -> DataFrame:
    """By key, the words of each text that are not in a run of eight words found in another text of its host."""
    parts = parts_of(outside)

    def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends, first = word_bounds(data > 0x20, offsets)
        return starts, ends, first, window_hashes(span_hashes(BYTE_VALUE[data], starts, ends), RUN)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            keys_of, hosts = batch.column(0).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            for rows, data, offsets in text_slices(pa.array(range(len(batch))), batch.column(1)):
                _, _, first, runs = words(data, offsets)
                text = np.repeat(np.arange(len(rows)), np.diff(first))
                at = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
                named = mix(runs[at] ^ hosts[rows[text[at]]])
                yield once_a_text(named, keys_of[rows[text[at]]], at - first[text[at]])

    sent = outside.select("key", "text", "host").mapInArrow(lambda b: sent_windows(suffixes(b), parts, by_text=True), packed_schema("windows", "keys", "places"))
    # Pages with an article need no more words; the others are kept with their own runs only.
    asked = outside.where("asked").groupBy("key").agg(F.first("text").alias("text"))
    asked = send_texts(asked.withColumn("id", F.lit(None).cast("string")), parts)

    def keep(left: pa.Table, right: pa.Table) -> pa.Table:
        known, out = Places.of(right), []
        for _, keys, data, offsets in received_texts(left):
            starts, ends, first, runs = words(data, offsets)
            # Only the first place of a run in each text is known, so the others are looked up within the text.
            text = np.repeat(np.arange(len(keys)), np.diff(first))
            own = mix(runs ^ mix(text[: len(runs)].astype(np.uint64) + np.uint64(1)))
            shared = np.isin(own, own[known.among(keys, first[:-1])]) & (text[: len(runs)] == text[len(text) - len(runs) :])
            unique = ~covered(np.flatnonzero(shared), RUN, len(starts))
            for i, key in enumerate(keys.tolist()):
                lines: list[list[str]] = [[]]
                for w in range(first[i], first[i + 1]):
                    if w > first[i] and 0x0A in data[ends[w - 1] : starts[w]]:
                        lines.append([])
                    if unique[w]:
                        lines[-1].append(data[starts[w] : ends[w]].tobytes().decode())
                out.append({"key": key, "own": "\n\n".join(" ".join(line) for line in lines if line)})
        return pa.Table.from_pylist(out, pa.schema([("key", pa.int64()), ("own", pa.string())]))

    return asked.groupBy("part").cogroup(repeated_windows(sent, parts, by_text=True).groupBy("part")).applyInArrow(keep, "key long, own string")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page row: id, url and ``text``, blocks separated by an empty line.

    White space within a block becomes one space and character references are decoded.  A
    page that is null, empty or holds nothing but boilerplate has an empty text.  Pages
    without a host are compared with each other.
    """
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1)))
    asked = F.col("article").isNull() & (F.col("plain") != "")
    text = F.when(asked, F.col("plain")).otherwise(F.concat_ws("\n", "plain", "marked"))
    key = F.xxhash64(host, text, asked)
    outside = _parsed(pages, id_col, url_col, html_col).select(key.alias("key"), text.alias("text"), host.alias("host"), asked.alias("asked"))
    own = stored(_own_runs(outside).where("own <> ''"), "own-runs")
    # Pages that need no text from there are spread by their ids.
    articles = _parsed(pages, id_col, url_col, html_col).select("id", "url", "article", F.when(asked, key).otherwise(F.xxhash64("id")).alias("page_key"), asked.alias("asked"))
    articles = articles.unionAll(pages.where(f"coalesce({html_col}, '') = ''").select(id_col, url_col, F.lit(None).cast("string"), F.xxhash64(id_col), F.lit(False)))
    found = articles.join(own, F.col("asked") & (F.col("page_key") == F.col("key")), "left")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.coalesce("article", "own", F.lit("")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
