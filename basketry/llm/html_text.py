"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element leaves one line.  Lines of menus, adverts, forms, comments and
other furniture are left out.  A form, or an element with a telling name, is no furniture where it holds the main
text.

The text lengths of the other lines are summed over a sliding window.  The main text lies around the lines where the
sum first and last surges, and reaches on either side to where the text dives to nothing.  Lines that are mostly links
weigh nothing.  If article and main elements hold most of the text, lines outside them weigh nothing instead.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines summed together
SURGE = 40  # characters in a window that only a main text has; a page without such a window has a short one
LINKS = 0.5  # share of link text from which a line counts as a menu
ROWS_TOGETHER = 256

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math|object|select|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*+>", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")

# Elements that begin a new line, and those without an end tag.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("head nav footer aside menu dialog".split())
FORMS = frozenset("form fieldset".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# First or last words of class names and ids that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies discussion disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notification overlay pager pagination popup promo promotion recommended related replies reply
    respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
LAYOUT_WORDS = frozenset("with has no without".split())
IN_ARTICLE = frozenset("header widget".split())  # names that mark parts of the text inside article and main
# Readers' own texts can outweigh an article.  So can the other texts of this kind beside a short one.
COMMENTS = frozenset("comment comments discussion disqus replies reply respond".split())
NEVER_MAIN = COMMENTS | frozenset("""ad ads advert advertisement adverts consent cookie cookies gdpr newsletter promo
    promotion recommended related sponsor sponsored""".split())


@dataclass(eq=False)
class Named:
    """An open element that is furniture by its names, or as a form, unless it holds the main text."""
    names: set[str]
    holds_main: bool = False


@dataclass
class Place:
    """What is known of an element and those around it."""
    furniture: bool = False
    named: tuple[Named, ...] = ()
    marked: bool = False  # inside article or main
    article: int = 0  # number of the outermost article


@dataclass
class Line:
    text: str
    links: int
    place: Place

    @property
    def unlinked(self) -> int:
        return max(0, len(self.text) - self.links)


def _furniture(tag: str, attributes: str, marked: bool) -> tuple[bool, set[str]]:
    """Whether an element is furniture for certain, and the names that make it likely."""
    names = {"form"} if tag in FORMS else set()
    if tag in FURNITURE or tag == "header" and not marked:
        return True, names
    if not attributes or tag in ("html", "body", "main"):
        return False, names
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "role" and value in ROLES:
            return True, names
        if name == "role" and value == "form":
            names.add("form")
        if name in ("class", "id"):
            for label in value.split():
                words = re.split(r"[-_]+", label)
                ends = {words[0], words[-1]} & FURNITURE_NAMES
                if ends and not LAYOUT_WORDS & {*words} and not (marked and ends <= IN_ARTICLE):
                    names |= ends
    return False, names


def page_lines(html: str) -> tuple[list[Line], list[tuple[str, Place]]]:
    """The text lines of a page in order, without certain furniture, and the places of main, article and h1 elements."""
    lines: list[Line] = []
    landmarks: list[tuple[str, Place]] = []
    held: list[str] = []
    open_: list[tuple[str, Place]] = []
    page = Place()
    linked = links = at = 0

    def end_line() -> None:
        nonlocal links
        text = " ".join(unescape("".join(held)).split())
        place = open_[-1][1] if open_ else page
        if text and not place.furniture:
            lines.append(Line(text, links, place))
        held.clear()
        links = 0

    for token in _TOKEN.finditer(html):
        text = html[at:token.start()]
        at = token.end()
        held.append(text)
        links += len(text) if linked else 0
        tag = (token[3] or "").lower()
        if not tag:
            held.append(" " if token[1] else "")
        elif tag == "br" or tag in ("td", "th"):
            held.append(" ")
        if tag in BLOCKS:
            end_line()
        if tag == "a":
            linked = not token[2]
        if not tag or tag in VOID:
            continue
        if token[2]:
            places = [i for i, element in enumerate(open_) if element[0] == tag]
            if places:
                place = open_[places[-1]][1]
                if (place.furniture or place.named) and tag not in BLOCKS:
                    end_line()
                del open_[places[-1]:]
            continue
        if tag in BLOCKS and open_ and open_[-1][0] in ("p", tag if tag in ("li", "dt", "dd", "tr") else "p"):
            open_.pop()  # such an element ends where the next one begins
        place = open_[-1][1] if open_ else page
        furniture, names = _furniture(tag, token[4], place.marked)
        if (furniture or names) and not place.furniture and tag not in BLOCKS:
            end_line()
        if furniture or names or tag in ("article", "main"):
            place = Place(place.furniture or furniture, place.named + ((Named(names),) if names else ()),
                          place.marked or tag in ("article", "main"),
                          place.article or (len(landmarks) + 1 if tag == "article" else 0))
        if tag in ("article", "main", "h1") and not place.furniture:
            landmarks.append((tag, place))
        open_.append((tag, place))
    held.append(html[at:])
    end_line()
    return lines, landmarks


def _without_named_furniture(lines: list[Line], landmarks: list[tuple[str, Place]]) -> list[Line]:
    """Leave out lines in named elements, except those elements that hold the main text.

    They hold it if the page's only main, h1 or large article elements are in them, or if elements of one name
    together have most of the page's unlinked text.
    """
    if not any(line.place.named for line in lines):
        return lines
    total, by_name, by_article = 0, Counter(), Counter()
    for line in lines:
        names = {name for element in line.place.named for name in element.names}
        if not names & COMMENTS:
            total += line.unlinked
            by_article[line.place.article] += line.unlinked
            for name in names:
                by_name[name] += line.unlinked
    main_names = {name for name, size in by_name.items() if size >= SURGE and 2 * size >= total} - NEVER_MAIN
    for kind in ("main", "h1", "article"):
        places = [place for tag, place in landmarks
                  if tag == kind and (tag != "article" or 0 < total <= 2 * by_article[place.article])]
        if all(place.named for place in places):
            for place in places:
                for element in place.named:
                    element.holds_main = True
    return [line for line in lines if all(x.holds_main or x.names <= main_names for x in line.place.named)]


def main_text(html: str | None) -> str:
    """The lines of the main text, joined by blank lines; empty if there are none."""
    lines = _without_named_furniture(*page_lines(html or ""))
    marked = sum(line.unlinked for line in lines if line.place.marked)
    if 0 < sum(line.unlinked for line in lines) <= 2 * marked:
        weights = [max(1, line.unlinked) if line.place.marked else 0 for line in lines]
    else:
        marked = 0
        weights = [len(line.text) if line.links < LINKS * len(line.text) else 0 for line in lines]
    start, end = text_span(weights)
    return "\n\n".join(line.text for line in lines[start:end] if line.place.marked or not marked)


def text_span(weights: list[int]) -> tuple[int, int]:
    """First line of the main text and the line after its last, given the length that counts of each line."""
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = SURGE if max(sums, default=0) >= SURGE else 1
    surging = [i for i, total in enumerate(sums) if total >= surge]
    if not surging:
        return 0, 0
    start, end = next(i for i in range(surging[0], len(weights)) if weights[i]), surging[-1]
    while start and weights[start - 1]:
        start -= 1
    while end < len(sums) and sums[end]:
        end += 1
    return start, end


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text (the main text of html) and n_chars (its code points) to every row, and drop html.

    Character references are decoded, white space within a line becomes one space, and lines are joined by two
    line feeds.  A null or empty page has an empty text.  Columns named text or n_chars are replaced.
    """
    pages = pages.drop("text", "n_chars").withColumn("html", F.col("html").cast("string"))
    place = pages.columns.index("html")
    schema = pages.drop("html").withColumns({"text": F.lit("").cast("string"), "n_chars": F.lit(0).cast("long")}).schema

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                texts = [main_text(html) for html in part.column(place).to_pylist()]
                columns = [x for i, x in enumerate(part.columns) if i != place]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=schema.names)

    return pages.mapInArrow(run, schema)
