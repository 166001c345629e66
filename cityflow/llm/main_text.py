"""Main text of web pages by the distribution of text over lines.

The markup is stripped and each block element gives one line.  Menus, adverts,
forms and other furniture leave empty lines instead of their text.  Text
lengths are summed over a sliding window of lines.  Text surges at the first
full window and dives after the last one.  The main text is all that lies
between, short lines included.

The windows also decide whether to believe the markup.  An article element is
the main text unless the text around it is long and far denser, as on pages
that mark up only their teasers.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.session import ship_package
from cityflow.sources.tables import table

WINDOW = 3
#: A window is full if it has at least this share of the fullest window's characters.
LEAST_SHARE = 0.25
#: Text outside of an article needs this many characters in a window to overrule it.
LONG_TEXT = 400

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("aside button datalist dialog embed footer form head header iframe input menu nav noscript object script "
                      "select style svg template textarea canvas audio video".split())
MAIN = frozenset(["article", "main"])
ENDS_PARAGRAPH = INLINE | {"br", "img", "wbr"}
FURNITURE_NAMES = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
                            "consent cookie cookies disqus footer login menu menubar modal nav navbar navigation newsletter "
                            "notice notices popup promo promoted related reply replies search share sharing sidebar signup "
                            "social sponsor sponsored subscribe toolbar widget".split())
#: Words that name a place or a box.  They may stand beside a furniture name, as in "share-buttons".
LAYOUT_NAMES = frozenset("area articles bar block body bottom box button buttons container content form global group icons inner "
                         "item items left link links list main outer page panel post posts primary reader right secondary "
                         "section site slot thread top unit user wrap wrapper".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())


def names_furniture(name: str) -> bool:
    """Whether a class or id names furniture as a whole: "share-buttons" does,
    "market-share" doesn't."""
    words = set(re.findall(r"[^\W\d_]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
    return not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | LAYOUT_NAMES


class PageLines(HTMLParser):
    """``lines``: text of each block, None for furniture; ``in_main``: whether
    the line stands in an article or main element; ``linked``: how many of its
    characters are links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[str | None] = []
        self.in_main: list[bool] = []
        self.linked: list[int] = []
        self._text: list[str] = []
        self._open: list[str] = []
        self._main = 0
        self._in_link = False
        self._link_size = 0
        self._hidden_from: int | None = None
        self.feed(html)
        self.close()
        self._end_line()

    def _add(self, line: str | None) -> None:
        self.lines.append(line)
        self.in_main.append(self._main > 0)
        self.linked.append(self._link_size)

    def _end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self._add(line)
        self._link_size = 0

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE:
            return True
        if tag in ("html", "body") or tag in MAIN:
            return False
        named = {k: v or "" for k, v in attrs}
        names = f"{named.get('class', '')} {named.get('id', '')}".split()
        return (any(map(names_furniture, names)) or named.get("role", "").lower() in FURNITURE_ROLES
                or "hidden" in named or named.get("aria-hidden") == "true")

    def handle_starttag(self, tag, attrs):
        self._in_link |= tag == "a"
        if tag not in ENDS_PARAGRAPH and self._open and self._open[-1] == "p":
            self._close(len(self._open) - 1)
        if tag == "li" and self._open and self._open[-1] == "li":
            self._close(len(self._open) - 1)
        if self._hidden_from is None:
            if tag not in INLINE:
                self._end_line()
            if self._is_furniture(tag, attrs):
                self._end_line()
                self._add(None)
                if tag not in VOID:
                    self._hidden_from = len(self._open)
        if tag not in VOID and (tag not in INLINE or self._hidden_from == len(self._open)):
            self._open.append(tag)
            self._main += tag in MAIN

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if tag in self._open:
            self._close(len(self._open) - 1 - self._open[::-1].index(tag))

    def _close(self, depth: int) -> None:
        if self._hidden_from is None:
            self._end_line()
        self._main -= sum(t in MAIN for t in self._open[depth:])
        del self._open[depth:]
        if self._hidden_from is not None and depth <= self._hidden_from:
            self._hidden_from = None

    def handle_data(self, data):
        if self._hidden_from is None:
            self._text.append(data)
            self._link_size += len(data.strip()) * self._in_link


def _windows(lengths: list[int]) -> np.ndarray:
    """Characters in the window that starts at each line."""
    return np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1:]


def _between_surge_and_dive(lines: list[str | None], lengths: list[int], share: float) -> list[str]:
    """The lines from the first full window to the last.  ``lengths`` is 0 for
    lines that can't start or end the text."""
    place, spread = [], []
    for i, (line, length) in enumerate(zip(lines, lengths)):
        # Furniture is as wide as a window, so that no window reaches over it.
        place += [i] * (1 if line else WINDOW)
        spread += [length] * (1 if line else WINDOW)
    if not any(spread):
        return []
    sums = _windows(spread)
    full = np.flatnonzero(sums >= max(1, share * sums.max()))
    surge, dive = full[0], min(full[-1] + WINDOW, len(spread)) - 1
    while surge and spread[surge - 1]:
        surge -= 1
    while not spread[surge]:
        surge += 1
    while dive + 1 < len(spread) and spread[dive + 1]:
        dive += 1
    while not spread[dive]:
        dive -= 1
    return [line for line in lines[place[surge]:place[dive] + 1] if line]


def main_text(html: str | None) -> str:
    """The page's main lines, joined by one space."""
    page = PageLines(html or "")
    article = [line if inside else None for line, inside in zip(page.lines, page.in_main)]
    around = [None if inside else line for line, inside in zip(page.lines, page.in_main)]
    unlinked = [max(0, len(line or "") - linked) for line, linked in zip(page.lines, page.linked)]
    if any(article):
        inside = _windows([len(line or "") for line in article]).max()
        outside = _windows([n if line else 0 for n, line in zip(unlinked, around)]).max()
        if outside < LONG_TEXT or inside >= LEAST_SHARE * outside:
            return " ".join(_between_surge_and_dive(article, [len(line or "") for line in article], 0))
    return " ".join(_between_surge_and_dive(page.lines, unlinked, LEAST_SHARE))


def _extract(batches):
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep`` and each page's main ``text``.

    White space inside a block becomes one space and blocks are joined by one
    space.  Null, empty and text-free pages give an empty text.  Repeated rows
    are all returned.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(*keep, F.col(html_column).alias("html"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "html")
    return rows.mapInArrow(_extract, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` table and its length in characters."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
