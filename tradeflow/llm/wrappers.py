"""Main text of web pages, with wrappers learned per host.

A wrapper is a union-free regular expression over a host's pages: a sequence of
regions and text slots in which parts may be optional or repeated.  It starts as
one page and is aligned with the next: where texts differ, the text becomes a
slot; what only one side has becomes optional; what a page has again is one
repeated group.  Every place of a layout is in the wrapper once, so a wrapper is
as long as a host has places, however many pages it has.  Wrappers merge like
pages do: each partition learns its own, and a few rounds of merging leave one
per host.

The wrapper tells which region holds the story: that with the longest text in
slots.  An ``article`` that pages have once goes before anything else; where
they have several (teasers, comments) lengths decide, on the page too.  Text
directly in the body or in ``main`` is read from the first slot to the last, so
that texts every page has around the story stay out.  Menus, footers, forms and
the like are left out by their tags, roles and the names of their containers;
a paragraph is never judged by its name, unless that says that it is an advert.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.workspace import Workspace

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|title|textarea|iframe|select)\b(?:[^>]*?/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/]|$)""", re.I)
#: Elements within a line of text; all others separate blocks.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
UNCLOSED = set("p li tr td th dt dd option".split())
#: Elements that hold a piece of text, not a region of the page.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre td th dt dd figcaption".split())
#: Elements and roles of regions outside a story.
OTHER_TAGS = set("head nav aside footer form button dialog menu object canvas audio video".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in class names and ids: those of adverts, and those of other regions outside a story.
ADVERTS = set("ad ads advert adverts advertisement advertising adsense sponsor sponsored".split())
OTHER_WORDS = ADVERTS | set(
    "banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promotion recommended related "
    "reply replies share sharing sidebar social subscribe subscription teaser teasers toolbar widget".split()
)
#: A name such as ``has-sidebar`` tells what is elsewhere on the page.
ABOUT_OTHERS = set("has with no without is".split())
#: Outside an article these begin a page, inside they hold its title.
HEADER = "header"


class Text(NamedTuple):
    """A piece of text: the number and name of its region on the page, its place in the layout, and whether it is a link."""

    region: int
    name: str
    place: str
    text: str
    linked: bool


class _Element(NamedTuple):
    tag: str
    other: bool
    region: int
    name: str
    holder: str
    place: str


class Token(NamedTuple):
    """A place of a wrapper.

    ``key`` tells the text that all pages have there, and is None for a slot.
    ``length`` sums the characters outside links over ``pages`` pages.
    """

    name: str
    place: str
    key: int | None
    optional: bool
    repeated: bool
    length: int
    pages: int


def _names(rest: str) -> tuple[set[str], str]:
    """The words of an element's class names and id that say what it is, and the first of them."""
    words: list[str] = []
    for name, *values in _ATTRIBUTE.findall(rest) if rest else ():
        if name.lower() in ("class", "id"):
            for value in "".join(values).lower().split():
                parts = re.findall(r"[a-z]+", value)
                words += parts if parts and parts[0] not in ABOUT_OTHERS else []
    return set(words), words[0] if words else ""


def _is_hidden(rest: str) -> bool:
    """Whether attributes other than names put an element outside a story."""
    for name, *values in _ATTRIBUTE.findall(rest) if rest else ():
        name, value = name.lower(), "".join(values).lower()
        if (
            (name == "role" and value in OTHER_ROLES)
            or name == "hidden"
            or (name == "aria-hidden" and value == "true")
            or (name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
        ):
            return True
    return False


def page_texts(page: str | None) -> Iterator[Text]:
    """The texts of a page outside other regions, in order.

    A region is an ``article`` or ``main`` element, or the rest of the page;
    names of articles that are called comments, teasers or the like begin with
    ``~``.  Block tags are given as texts of one space.  Missing end tags are
    tolerated: an end tag closes everything opened since its start tag.
    """
    page = page or ""
    top = _Element("", False, 0, "body", "", "")
    open_: list[_Element] = []
    others, at, regions, linked = 0, 0, 1, False
    for token in _TOKEN.finditer(page):
        now = open_[-1] if open_ else top
        if token.start() > at and not others:
            yield Text(now.region, now.name, now.place, entities.unescape(page[at : token.start()]), linked)
        at = token.end()
        tag, rest = (token["tag"] or "").lower(), token["rest"]
        if not tag:
            continue
        inline = tag in INLINE
        if tag == "a":
            linked = not token["end"]
        if not inline and not others:
            yield Text(now.region, now.name, now.place, " ", False)
        if token["end"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].tag == tag:
                    others -= sum(element.other for element in open_[i:])
                    del open_[i:]
                    break
        elif tag not in VOID and not rest.endswith("/"):
            if tag in UNCLOSED and open_ and open_[-1].tag == tag:
                others -= open_.pop().other
                now = open_[-1] if open_ else top
            words, first = _names(rest)
            main = tag == "main" or re.search(r"""\brole\s*=\s*["']?main\b""", rest, re.I)
            if main or tag == "article":
                kind = "main" if main else "article"
                name = f"{'~' if words & OTHER_WORDS or now.name[0] == '~' else ''}{kind}.{first}"
                element = _Element(tag, _is_hidden(rest), regions, name, "", "")
                regions += 1
            else:
                in_story = now.name != "body"
                in_paragraph = tag in PARAGRAPHS or (inline and now.tag in PARAGRAPHS)
                other = (
                    tag in OTHER_TAGS
                    or (tag == HEADER and not in_story)
                    or (tag not in ("html", "body") and bool(words & (ADVERTS if in_paragraph else OTHER_WORDS) or (HEADER in words and not in_story)))
                    or _is_hidden(rest)
                )
                holder = now.holder if inline or tag in PARAGRAPHS or not first else first
                element = _Element(tag, other, now.region, now.name, holder, now.place if inline else f"{holder}/{tag}")
            if element.other or not inline:
                open_.append(element)
                others += element.other
    if at < len(page) and not others:
        now = open_[-1] if open_ else top
        yield Text(now.region, now.name, now.place, entities.unescape(page[at:]), linked)


def region_lengths(texts: list[Text]) -> dict[int, int]:
    """The characters outside links of each region that has text."""
    lengths: dict[int, int] = {}
    for text in texts:
        if size := len(text.text.strip()):
            lengths[text.region] = lengths.get(text.region, 0) + (0 if text.linked else size)
    return lengths


def page_wrapper(texts: list[Text]) -> list[Token]:
    """A page as a wrapper.  Of regions with one name, the longest stands for all."""
    lengths, longest, count = region_lengths(texts), {}, {}
    for region, name in dict.fromkeys((text.region, text.name) for text in texts if text.region in lengths):
        count[name] = count.get(name, 0) + 1
        if name not in longest or lengths[region] > lengths[longest[name]]:
            longest[name] = region
    pieces: dict[tuple[str, str], list[Text]] = {}
    for text in texts:
        if longest.get(text.name) == text.region and text.text.strip():
            pieces.setdefault((text.name, text.place), []).append(text)
    return [
        Token(
            name,
            place,
            xxhash.xxh3_64_intdigest(" ".join("".join(text.text for text in found).split())) - 2**63,
            False,
            count[name] > 1,
            sum(len(text.text.strip()) for text in found if not text.linked),
            1,
        )
        for (name, place), found in pieces.items()
    ]


def align(a: list[Token], b: list[Token]) -> list[Token]:
    """The wrapper that matches what either wrapper matches, with each place once."""
    places = [[token[:2] for token in tokens] for tokens in (a, b)]
    changes = [("equal", 0, len(a), 0, len(b))] if places[0] == places[1] else SequenceMatcher(None, *places, autojunk=False).get_opcodes()
    result: dict[tuple[str, str], Token] = {}
    for kind, i, j, k, m in changes:
        for token in a[i:j] + b[k:m]:
            token = token._replace(optional=token.optional or kind != "equal")
            if known := result.get(token[:2]):
                token = Token(
                    token.name,
                    token.place,
                    token.key if token.key == known.key else None,
                    token.optional or known.optional,
                    token.repeated or known.repeated,
                    token.length + known.length,
                    token.pages + known.pages,
                )
            result[token[:2]] = token
    return list(result.values())


def story_slots(wrapper: list[Token]) -> dict[str, list[str]]:
    """The regions that may hold a host's story, the likeliest first, each with the places of its slots.

    A text that only one page has counts as a slot, and so does every text where
    none ever changes.  Comments and teasers are no story while a host has others.
    """
    texts = [token for token in wrapper if token.length]
    texts = [token for token in texts if token.name[0] != "~"] or texts
    found: dict[str, list[Token]] = {}
    for token in [token for token in texts if token.key is None or token.pages == 1] or texts:
        found.setdefault(token.name, []).append(token)

    def rank(name: str) -> tuple:
        tokens = found[name]
        once = name.startswith("article") and not any(token.repeated for token in tokens)
        return not once, -sum(token.length for token in tokens) / max(token.pages for token in tokens), name

    return {name: sorted(token.place for token in found[name]) for name in sorted(found, key=rank)}


def main_text(page: str | None, slots: dict[str, list[str]] | None = None) -> str:
    """The story of a page: its longest region of the likeliest name in ``slots``.

    A page that has none of its host's regions is its own wrapper.
    """
    texts = list(page_texts(page))
    lengths = region_lengths(texts)
    names = {text.name for text in texts if text.region in lengths}
    if not slots or not names & slots.keys():
        slots = {name: places for name, places in story_slots(page_wrapper(texts)).items() if not slots or name[0] != "~"}
    name = next((name for name in slots if name in names), None)
    if name is None:
        return ""
    region = max(dict.fromkeys(text.region for text in texts if text.name == name and text.region in lengths), key=lengths.__getitem__)
    story = [text for text in texts if text.region == region]
    if "article" not in name:
        places = set(slots[name])
        inside = [i for i, text in enumerate(story) if text.place in places and text.text.strip()]
        story = story[inside[0] : inside[-1] + 1] if inside else story
    return " ".join("".join(text.text for text in story).split())


def _merge(rows: Iterator[tuple[str, list[Token]]]) -> pd.DataFrame:
    merged: dict[str, list[Token]] = {}
    for host, wrapper in rows:
        if wrapper:
            merged[host] = align(merged[host], wrapper) if host in merged else wrapper
    return pd.DataFrame({"host": list(merged), "wrapper": [json.dumps(wrapper) for wrapper in merged.values()]}, dtype=object)


def read_wrapper(stored: str) -> list[Token]:
    return [Token(*token) for token in json.loads(stored)]


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part = TaskContext.get().partitionId()
    for batch in batches:
        yield _merge((host, page_wrapper(list(page_texts(page)))) for host, page in zip(batch["host"], batch["html"], strict=True)).assign(part=part)


def _join(rows: pd.DataFrame) -> pd.DataFrame:
    ordered = rows.sort_values(["part", "wrapper"])
    return _merge(zip(ordered["host"], map(read_wrapper, ordered["wrapper"]), strict=True)).assign(part=int(rows["part"].min()))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages(host, html)``, as JSON; a host whose pages have no text has none."""
    kind = "host string, wrapper string, part int"
    learned = pages.mapInPandas(_learn, kind)
    for parts in (4096, 64, 1):  # at most about as many wrappers meet in one task as there are pages per batch
        learned = learned.groupBy("host", F.pmod("part", F.lit(parts))).applyInPandas(lambda rows: _join(rows), kind)
    return learned.drop("part")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks are joined by one space, and any white space is one space.  The text
    is empty for null and empty pages and for pages with nothing but other
    regions.  Pages are read whole, however long.  Pages without a host share
    one wrapper; repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    @F.pandas_udf("string")
    def slots(wrapper: pd.Series) -> pd.Series:
        return wrapper.map(lambda stored: json.dumps(story_slots(read_wrapper(stored)))).astype(object)

    stories = infer_wrappers(rows.select("host", "html")).select("host", slots("wrapper").alias("slots"))
    stories = Workspace(pages.sparkSession, "wrappers").write("slots", stories)

    @F.pandas_udf("string")
    def extract(html: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, json.loads(known) if known else None) for page, known in zip(html, slots, strict=True)], dtype=object)

    texts = rows.join(stories, "host", "left").select("page_id", "url", extract("html", "slots").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
