"""Main text of web pages through wrappers inferred per host.

A page is a stream of text slots, each at a place in the element tree.  A wrapper is a union-free
regular expression over such slots: some are optional, some repeated.  The streams of one host are
aligned one after the other; slots that only one side has become optional, and equal neighbouring
groups become one repeated group.  Every task aligns the pages it holds, and the resulting wrappers
are aligned in the same way, so no host needs to fit into one task.

What every page says in a slot is then counted over the whole host.  If nearly all different pages say the
same, the slot belongs to the template; otherwise it is a text slot.  The text slots that hold most of what a host writes are its
article, and they are read from every page.  Names of elements and classes are hints: they tell menus
and notices that change from page to page, and serve hosts with few pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import lookup_side, stored
from tablewright.sources import read_table

# Comments, elements whose content is no text, and tags; quoted values may hold ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that flow inside a line of text, and elements without content.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Elements and class, id or role words that stand around an article, and those that mark it.
_AROUND = frozenset("head nav header footer aside button select dialog menu".split())
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb "
    "breadcrumbs header footer sidebar aside cookie cookies consent notice notices popup modal newsletter "
    "subscribe share social related recommended comment comments replies disqus complementary contentinfo "
    "search login".split()
)
_ARTICLE = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article main content post entry story".split())
_GROUP = 6

# A slot is template if enough different pages are known and this share of them says the same.
PAGES_NEEDED = 5
TEMPLATE_SHARE = 0.8


def _step(tag: str, attributes: str) -> str:
    """An element as part of a place: its tag, the letters of its first class or id, and a mark.

    ``-`` stands around the article and ``+`` marks it.  ``~`` stands around it unless most text is inside,
    as with a form, or a class name that speaks of both.
    """
    if tag in ("html", "body"):
        return tag
    names = [w.lower() for g in _NAME.findall(attributes) for w in "".join(g).split()]
    step = f"{tag}.{re.sub('[^a-z]', '', names[0])}" if names else tag
    if tag in _AROUND:
        return step + "-"
    if tag in _ARTICLE:
        return step + "+"
    parts = [re.split("[-_]+", name) for name in names]
    words = {w for part in parts if part[0] not in ("has", "with", "no") for w in part}
    around, article = bool(words & _AROUND_WORDS), bool(words & _ARTICLE_WORDS)
    return step + ("~" if tag == "form" or around and article else "-" if around else "+" if article else "")


def blocks(page: str | None) -> list[tuple[str, str]]:
    """(place, text) of each text block of a page, in page order.

    The place lists the block elements around the text.  Character references are decoded and white
    space becomes single spaces.
    """
    page = page or ""
    found: list[tuple[str, str]] = []
    tags: list[str] = []
    steps: list[str] = []
    held: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append(("/".join(steps), text))

    at = 0
    for m in _MARKUP.finditer(page):
        held.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag in ("br", "img"):
                held.append(" ")
            continue
        flush()
        if m[2]:
            if tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                del tags[last:], steps[last:]
        elif tag not in _VOID:
            # A paragraph ends where the next block starts; list items and cells end each other.
            while tags and (tags[-1] == "p" or tags[-1] in _ENDED_BY.get(tag, ())):
                tags.pop()
                steps.pop()
            tags.append(tag)
            steps.append(_step(tag, m[4]))
    held.append(page[at:])
    flush()
    return found


class Slot(NamedTuple):
    """Text at one place of a host's pages."""

    place: str
    optional: bool
    repeated: bool
    size: int  # characters on all pages
    said: dict[str, int]  # page -> sum of the hashes of its texts here


def _joined(x: Slot, y: Slot) -> Slot:
    """Two neighbouring slots as one repeated slot, which takes over what ``x`` knows."""
    for page, text in y.said.items():
        x.said[page] = x.said.get(page, 0) + text
    return Slot(x.place, x.optional or y.optional, True, x.size + y.size, x.said)


def _matched(x: Slot, y: Slot) -> Slot:
    """The same slot in two wrappers, which takes over what ``x`` knows; of two copies of a page the smaller sum counts."""
    for page, text in y.said.items():
        x.said[page] = min(x.said.get(page, text), text)
    return Slot(x.place, x.optional or y.optional, x.repeated or y.repeated, x.size + y.size, x.said)


def fold(slots: list[Slot]) -> list[Slot]:
    """``slots`` with equal neighbouring groups of up to six slots as one group of repeated slots."""
    out: list[Slot] = []
    for slot in slots:
        out.append(slot)
        for n in range(1, min(_GROUP, len(out) // 2) + 1):
            first, second = out[-2 * n : -n], out[-n:]
            if all(x.place == y.place for x, y in zip(first, second)):
                out[-2 * n :] = [_joined(x, y) for x, y in zip(first, second)]
                break
    return out


def page_wrapper(page: str | None) -> list[Slot]:
    """The wrapper of a single page.

    Its longest text names the page, so copies of an article count as one page even if the menus differ.
    """
    found = blocks(page)
    name = f"{zlib.crc32(max((text for _, text in found), key=len, default='').encode('utf-8', 'replace')):08x}"
    return fold(
        [Slot(place, False, False, len(t), {name: zlib.crc32(t.encode("utf-8", "replace"))}) for place, t in found]
    )


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper of everything that one of two wrappers covers; it replaces ``wrapper``."""
    left, right = [s.place for s in wrapper], [s.place for s in other]
    if left == right:
        return [_matched(x, y) for x, y in zip(wrapper, other)]
    merged: list[Slot] = []
    for kind, i, j, k, n in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [_matched(x, y) for x, y in zip(wrapper[i:j], other[k:n])]
        else:
            merged += [s._replace(optional=True) for s in wrapper[i:j] + other[k:n]]
    return fold(merged)


def slot_numbers(wrapper: list[str], part: list[str]) -> list[int]:
    """For each place of a wrapper that went into ``wrapper``, the number of its slot there."""
    found = {place: n for n, place in reversed(list(enumerate(wrapper)))}
    numbers = [found[place] for place in part]
    for i, k, n in SequenceMatcher(None, wrapper, part, autojunk=False).get_matching_blocks():
        numbers[k : k + n] = range(i, i + n)
    return numbers


def is_template(pages, agreeing):
    """Whether nearly all of ``pages`` different pages say the same in a slot, as ``agreeing`` of them do."""
    return (pages >= PAGES_NEEDED) & (agreeing >= TEMPLATE_SHARE * pages)


def article_places(wrapper: list[Slot]) -> tuple[list[str], list[str]]:
    """The places of a host's article, and all places of text that do not lie around one.

    The second list serves pages that fill no slot of the article.  Where places with an article's name
    hold less than half of the text, as a headline beside an unnamed body does, both lists are equal.
    """
    sizes: Counter[str] = Counter()
    for slot in wrapper:
        agreeing = max(Counter(slot.said.values()).values(), default=0)
        if not is_template(len(slot.said), agreeing) and not any(step.endswith("-") for step in slot.place.split("/")):
            sizes[slot.place] += slot.size

    inside: Counter[str] = Counter()
    for place, size in sizes.items():
        steps = place.split("/")
        for n, step in enumerate(steps, 1):
            if step.endswith("~"):
                inside["/".join(steps[:n])] += size
    closed = {element + "/" for element, size in inside.items() if 2 * size <= sizes.total()}
    free = sorted(p for p in sizes if not any((p + "/").startswith(element) for element in closed))
    named = [p for p in free if any(step.endswith("+") for step in p.split("/"))]
    most = 2 * sum(sizes[p] for p in named) >= sum(sizes[p] for p in free)
    return (named if most else free), free


def host(url):
    """The host of a URL column; NULL and other text belong to the host without a name."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def infer_articles(pages: DataFrame) -> DataFrame:
    """``host`` and ``article`` (the two lists of ``article_places`` as JSON), one row per host of ``pages``.

    Tasks align the pages they hold, and each host's wrapper is aligned from these parts without their texts.
    The texts then go to the slots of that wrapper, where Spark counts them.
    """

    def combined(streams: Iterator[tuple[str, list[Slot]]]) -> dict[str, list[Slot]]:
        wrappers: dict[str, list[Slot]] = {}
        for name, slots in streams:
            wrappers[name] = align(wrappers[name], slots) if name in wrappers else slots
        return wrappers

    def from_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = combined((name, page_wrapper(page)) for name, page in zip(batch["host"], batch["html"]))
            parts = [json.dumps([slot[:4] for slot in wrapper]) for wrapper in found.values()]
            said = [json.dumps([slot.said for slot in wrapper]) for wrapper in found.values()]
            yield pd.DataFrame({"host": list(found), "part": parts, "said": said}, dtype=str)

    def from_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = combined(
            (name, [Slot(*slot, {}) for slot in json.loads(part)])
            for batch in batches
            for name, part in zip(batch["host"], batch["part"])
        )
        wrappers = [json.dumps([slot[:4] for slot in wrapper]) for wrapper in found.values()]
        yield pd.DataFrame({"host": list(found), "wrapper": wrappers}, dtype=str)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, wrapper, part, said in batch[["host", "wrapper", "part", "said"]].itertuples(index=False):
                places = [[slot[0] for slot in json.loads(slots)] for slots in (wrapper, part)]
                sums: Counter[tuple[int, str]] = Counter()
                for slot, pages_here in zip(slot_numbers(*places), json.loads(said)):
                    for page, text in pages_here.items():
                        sums[slot, page] += text
                rows = pd.DataFrame([(*key, text) for key, text in sums.items()], columns=["slot", "page", "text"])
                yield rows.assign(host=name)

    def articles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            free = [
                article_places([Slot(*slot, {}) for n, slot in enumerate(json.loads(wrapper)) if n not in template])
                for wrapper, template in zip(batch["wrapper"], map(set, batch["template"]))
            ]
            yield pd.DataFrame({"host": batch["host"], "article": [json.dumps(places) for places in free]}, dtype=str)

    parts = stored(
        pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(from_pages, "host string, part string, said string")
    )
    wrappers = stored(parts.select("host", "part").repartition("host").mapInPandas(from_parts, "host string, wrapper string"))
    said = parts.join(lookup_side(wrappers), "host").mapInPandas(texts, "slot int, page string, text long, host string")
    template = (
        said.groupBy("host", "slot", "page").agg(F.min("text").alias("text"))
        .groupBy("host", "slot", "text").agg(F.count("*").alias("pages"))
        .groupBy("host", "slot").agg(F.sum("pages").alias("pages"), F.max("pages").alias("agreeing"))
        .where(is_template(F.col("pages"), F.col("agreeing")))
        .groupBy("host").agg(F.collect_list("slot").alias("template"))
    )
    known = wrappers.join(template, "host", "left").withColumn("template", F.coalesce("template", F.array().cast("array<int>")))
    return known.mapInPandas(articles, "host string, article string")


@lru_cache(maxsize=4096)
def _places(article: str) -> list[frozenset[str]]:
    return [frozenset(places) for places in json.loads(article)]


def main_text(page: str | None, article: str) -> str:
    """The article blocks of a page in page order, with an empty line between them.

    A page that fills no slot of its host's article gives all its text slots that are not around one.
    """
    found = blocks(page)
    for places in _places(article):
        text = "\n\n".join(text for place, text in found if place in places)
        if text:
            return text
    return ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (with ``html``).

    NULL and empty pages, and pages without an article or other text of their own, give an empty
    text.  Pages without a usable URL share one wrapper.  Repeated rows get a row each; other columns
    play no part.  An empty table gives an empty result.
    """
    own = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    articles = lookup_side(stored(infer_articles(pages)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, article) for page, article in zip(batch["html"], batch["article"])]
            yield batch[["page_id", "url"]].assign(text=text)

    joined = own.join(articles, "host").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "article")
    return joined.mapInPandas(read, "page_id long, url string, text string")


def page_text_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
