"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of tags and words. Words score positive and tags negative, and one
linear scan finds the contiguous stretch with the highest sum: the article, where words are many and
tags few. How much a tag costs is learned from labelled pages: those that mark their article
themselves. Tags that stand outside articles cost many words, tags common within cost almost nothing.

Elements that are not article text wherever they stand (menus, forms, adverts, reader comments and
the like, told by tag or by class, id and role) score nothing and are left out of the result. A name
can mislead, so an element stays if it holds an article or most of the page's words. A form also stays
if it holds prose, without its controls and labels.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from math import inf, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import encoded, encoded_array, read_table

#: Pages that the tag costs are learned from.
LABELLED_PAGES = 2000
#: Tags that get a cost of their own, most frequent first; all others cost what unknown tags do.
LEARNED_TAGS = 1000
#: Words that a tag costs per unit of log odds of standing outside an article, and the least it costs.
WORDS_PER_UNIT = 6.0
LEAST_COST = 0.02
#: Log odds of tags that no labelled page holds.
UNKNOWN_TAG = 0.3
#: Words without a break that are prose and not a form's instructions.
PROSE = 25
#: Open elements that are searched for the one that a tag closes; browsers nest no deeper either.
DEEPEST = 512

_RAW = "script|style|noscript|template|textarea|svg|iframe"


def _tokens_with(name: str, attributes: str, otherwise: str) -> re.Pattern[str]:
    """Comments, elements without text, declarations, tags, a cut-off tag at the end, and ``otherwise``.

    What has no end runs to the end of the page. Names and attributes are never tried again in part.
    """
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{attributes}>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
        rf"|<(?P<close>/?)(?P<tag>[a-z]{name})(?P<attributes>{attributes})>|</?[a-z][^<>]*+\Z|{otherwise}",
        re.I | re.S,
    )


_TOKEN = _tokens_with(r"[^\s/>]*+", r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", r"(?P<broken><(?=/?[a-z]))|(?P<text>[^<]+|<+(?=<)|<)")
#: For the rest of a page from a tag on that never ends: tags end before the next "<", whatever the quotes.
_TOKEN_OF_REST = _tokens_with(r"[^\s/<>]*+", r"[^<>]*+", r"(?P<text><+(?=<)|<?[^<]+|<)")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

_ARTICLE = {"article", "main"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags of formulas: each symbol stands in its own, so they only part words and cost nothing.
_FORMULA = set(
    "annotation annotation-xml maction math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CELLS = set("td th".split())
_ROWS = _CELLS | set("tr caption colgroup".split())
_GROUPS = _ROWS | set("thead tbody tfoot".split())
_LISTS = set("ul ol menu dir dl table".split()) | _CELLS
#: Open elements that a start tag ends, as HTML lets their end tags be missing.
_ENDS = dict.fromkeys(
    "address article aside blockquote body center details dialog dir div dl fieldset figcaption figure footer form "
    "header hr main menu nav ol p pre search section summary table ul".split(),
    {"p", "head", "title"},
)
_ENDS |= dict.fromkeys(_HEADINGS, {"p", "head", "title"} | _HEADINGS) | dict.fromkeys(_CELLS, _CELLS) | dict.fromkeys(("tr", "caption", "colgroup"), _ROWS)
_ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), _GROUPS) | dict.fromkeys(("dt", "dd"), {"dt", "dd", "p"})
_ENDS |= {"li": {"li", "p"}, "option": {"option"}, "optgroup": {"option", "optgroup"}, "button": {"button"}, "a": {"a"}}
_LEFT_OUT = set("head title nav footer aside form button select menu dialog".split())
#: Left out however many words they hold.
_NEVER_TEXT = set("head title button select datalist label legend".split())
#: Left out of forms.
_FORM_PARTS = set("datalist label legend".split())
#: Parts of class names, ids and roles that mark what is not article text.
_LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer footer menu modal nav navbar navigation navigations newsletter "
    "notice notices popup promo promoted promotion recommended related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of readers' comments, which may well be longer than the article above them.
_COMMENTS = set("comment comments replies reply".split())
#: Names of what stands beside an article. Its teasers, like comments, are often marked up as articles.
_BESIDE = _COMMENTS | set("sidebar related recommended".split())
#: Parts of names that tell whether comments are allowed or how many there are, as in "comments-open".
_STATES = set("open closed enabled disabled on off count".split())
#: First parts of names that tell what an element has beside or within it, as in "has-sidebar".
_HAVING = set("has no not with without".split())
#: Left out too, but only outside the article, where they hold the site's name and not a heading.
_PAGE_HEADER = {"header", "masthead"}


def _tokens(html: str) -> Iterator[re.Match[str]]:
    """The tokens of a page, in time that grows with its length also where its markup is broken."""
    for found in _TOKEN.finditer(html):
        if found.lastgroup == "broken":
            yield from _TOKEN_OF_REST.finditer(html, found.start())
            return
        yield found


def _closed_by(tags: list[str], tag: str) -> int | None:
    """Place of the innermost open element that an end tag closes; what is open within it ends too."""
    bounds = _LISTS if tag in ("li", "dt", "dd") else {"table"} if tag in _GROUPS or tag == "table" else _CELLS
    for at in range(len(tags) - 1, max(-1, len(tags) - 1 - DEEPEST), -1):
        if tags[at] == tag:
            return at
        if tags[at] in bounds or (tag in _INLINE and tags[at] not in _INLINE):
            return None
    return None


def _ended_by(tags: list[str], tag: str) -> int | None:
    """Place of the outermost open element that a start tag ends."""
    ends, place = _ENDS[tag], None
    for at in range(len(tags) - 1, max(-1, len(tags) - 1 - DEEPEST), -1):
        over = tags[at]
        if over in ends:
            place = at
        elif over == "table" or not (over in _INLINE or tag in _GROUPS or (tag in ("li", "dt", "dd") and over in ("div", "address"))):
            break
    return place


def _left_out(tag: str, attributes: str, in_article: bool, in_main: bool, in_form: bool) -> str:
    """Why an element is to be left out: by its "tag", a "whole" name, a "part" of one, as what stands "beside" the
    article, or as "comments"; else empty.

    Names within articles are matched whole, as an article may have a section on related work. Ids
    there are anchors made from headings, and say nothing. Comments are told by parts of names
    everywhere, but not within a line, where the comments are those of program code.
    """
    if tag in _ARTICLE or tag in ("html", "body"):
        return ""
    inside = in_article or in_main
    if tag in _LEFT_OUT or (tag in _PAGE_HEADER and not inside) or (tag in _FORM_PARTS and in_form):
        return "beside" if tag == "aside" else "tag"
    if "=" not in attributes:
        return ""
    listed = _LEFT_OUT_NAMES if inside else _LEFT_OUT_NAMES | _PAGE_HEADER
    found = [(kind.lower() == "id", name) for kind, *values in _NAMES.findall(attributes) for name in "".join(values).lower().split()]
    names = {name for is_id, name in found if not (in_article and is_id)}
    parts = [set(re.split(r"[_\-]+", name)) for name in names]
    if tag in _INLINE:
        listed = listed - _COMMENTS
    elif tag not in _HEADINGS and (any(name in _COMMENTS for _, name in found) or any(x & _COMMENTS and not x & (_HAVING | _STATES) for x in parts)):
        return "comments"
    if names & listed:
        return "beside" if names & _BESIDE else "whole"
    first = (re.split(r"[_\-]+", name) for name in names)
    return "part" if not inside and any(x[0] not in _HAVING and not (listed - _COMMENTS).isdisjoint(x) for x in first) else ""


class _Seen(NamedTuple):
    """What a page held up to some place."""

    parts: int = 0
    #: Words outside links, so that a long menu does not pass for the text of the page.
    words: int = 0
    articles: int = 0
    headings: int = 0
    #: Blocks of at least PROSE words, outside of what is left out.
    prose: int = 0


def _stays(why: str, tag: str, around: int, begin: _Seen, end: _Seen, page: _Seen, holds_main: bool) -> bool:
    """Whether an element holds the article after all; ``around`` counts articles that it stands in.

    ``holds_main`` tells whether it holds the page's article rather than comments or teasers marked up as such.
    """
    articles = end.articles - begin.articles
    if articles and (holds_main and not around or tag == "form"):
        return True
    if tag == "form" and end.prose > begin.prose:
        return True
    if tag in _NEVER_TEXT or 2 * (end.words - begin.words) <= page.words:
        return False
    if why == "part" or tag == "form":
        return True
    elsewhere = page.headings > end.headings - begin.headings or page.prose > 0
    return page.articles == articles + around and not (why == "comments" and elsewhere)


def _parts(html: str) -> Iterator[tuple[str, str, int, bool]]:
    """Tags and texts in page order: (tag or "", text, its number of words, whether inside an article).

    Left-out elements give their tags without their texts.
    """
    parts: list[tuple[str, str, int, bool]] = []
    # Tags of open elements, and for those to be left out: why, articles around them, what was seen before.
    tags: list[str] = []
    marks: list[tuple[str, int, _Seen] | None] = []
    marked: list[tuple[str, str, int, _Seen, _Seen]] = []
    opened = dict.fromkeys((*_ARTICLE, "form"), 0)
    # Per article: how deep it stands in comments and the like, then in other left-out elements, and its place.
    depths: list[tuple[int, float, int]] = []
    beside = within = 0
    words = articles = headings = prose = block = 0
    in_link = inside = False

    def end(at: int) -> None:
        """End all open elements from the one at ``at``."""
        nonlocal words, prose, beside, within
        for tag, mark in zip(reversed(tags[at:]), reversed(marks[at:])):
            if tag in opened:
                opened[tag] -= 1
            if mark:
                begin = mark[2]
                beside -= mark[0] in ("beside", "comments")
                within -= tag != "form"
                marked.append((mark[0], tag, *mark[1:], _Seen(len(parts), words, articles, headings, prose)))
                words = begin.words if tag in _NEVER_TEXT else words
                prose = prose if tag == "form" else begin.prose
        del tags[at:], marks[at:]

    for found in _tokens(html):
        tag = found["tag"]
        if tag is None:
            text = found["text"]
            if text:
                text = unescape(text) if "&" in text else text
                count = len(text.split())
                parts.append(("", text, count, inside))
                if not in_link:
                    words += count
                    prose += block < PROSE <= block + count
                    block += count
            continue
        tag, closing = tag.lower(), bool(found["close"])
        if tag in _FORMULA:
            parts.append(("", " ", 0, inside))
            continue
        if tag not in _INLINE:
            in_link, block = False, 0
        elif tag == "a":
            in_link = not closing
        if closing:
            at = _closed_by(tags, tag) if tags else None
        else:
            at = _ended_by(tags, tag) if tags and tag in _ENDS else None
        if at is not None:
            end(at)
        if not closing and tag not in _VOID:
            why = _left_out(tag, found["attributes"], opened["article"] > 0, opened["main"] > 0, opened["form"] > 0)
            tags.append(tag)
            marks.append((why, opened["article"], _Seen(len(parts), words, articles, headings, prose)) if why else None)
            if why:
                beside += why in ("beside", "comments")
                within += tag != "form"
            headings += tag == "h1"
            if tag in opened:
                opened[tag] += 1
                if tag in _ARTICLE:
                    # A main element counts where no article stands in the open.
                    depths.append((beside, within if tag == "article" else inf, len(parts)))
                    articles += 1
        inside = opened["article"] > 0 or opened["main"] > 0
        parts.append((tag, "", 0, inside and tag not in _ARTICLE))
    end(0)
    page = _Seen(len(parts), words, articles, headings, prose)
    least = min(depths)[:2] if depths else None
    places = [place for *depth, place in depths if tuple(depth) == least]
    ends = {}
    for why, tag, around, begin, after in marked:
        at = bisect_left(places, begin.parts)
        if not _stays(why, tag, around, begin, after, page, at < len(places) and places[at] < after.parts):
            ends[begin.parts] = after.parts
    until = 0
    for i, part in enumerate(parts):
        until = max(until, ends.get(i, 0))
        if part[0] or i >= until:
            yield part


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag stands inside and outside the articles of pages that mark them."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for html in encoded(batch, "html"):
            for tag, _, _, inside in _parts(html.decode()):
                if tag:
                    counts.setdefault(tag, [0, 0])[inside] += 1
    outside, inside = zip(*counts.values()) if counts else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(inside, pa.int64()), pa.array(outside, pa.int64())], ["tag", "inside", "outside"])


def learn_costs(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Cost in words of each tag, from ``labelled_pages`` pages that mark their article, and all copies of these.

    The pages with the lowest hashes are taken, so that every run learns the same. Only hashes are sorted.
    """
    marked = pages.select("html", F.xxhash64("html").alias("hash")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    last = marked.select("hash").orderBy("hash").limit(labelled_pages).agg(F.max("hash")).first()[0]
    marked = marked.where(F.col("hash") <= F.lit(last)).select("html")
    counts = marked.mapInArrow(_count_tags, "tag string, inside bigint, outside bigint").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    frequent = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(LEARNED_TAGS).collect()
    return {r.tag: max(LEAST_COST, WORDS_PER_UNIT * log((r.outside + 0.5) / (r.inside + 0.5))) for r in frequent}


def main_text(html: str, costs: dict[str, float]) -> str:
    """The words of the highest-scoring stretch of a page, joined by one space; empty if none."""
    unknown = WORDS_PER_UNIT * UNKNOWN_TAG
    score = best = 0.0
    texts: list[str] = []
    begin = best_begin = best_end = 0
    for tag, text, count, _ in _parts(html):
        if tag:
            score -= costs.get(tag, unknown)
            if tag not in _INLINE:
                texts.append(" ")
        else:
            texts.append(text)
            score += count
            if score > best:
                best, best_begin, best_end = score, begin, len(texts)
        if score <= 0:
            score, begin = 0.0, len(texts)
    return " ".join("".join(texts[best_begin:best_end]).split())


def extracted(html: Column, costs: dict[str, float]) -> Column:
    """The main text of a column of pages; empty for NULL."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.decode(), costs) for page in encoded_array(pages)], pa.string())

    return extract(html.cast("string"))


def extract_pages(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``into``, one row per input row.

    An existing column of that name is replaced.
    """
    return pages.withColumn(into, extracted(F.col("html"), learn_costs(pages)))


def run_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = extract_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
