"""Product page extraction: the product name heading and the image sources.

Parsing uses the standard library's ``html.parser`` inside Arrow-batched
pandas UDFs; only page bodies that are actually needed are sent to Python.
Tag and attribute names are matched case-insensitively and character
references are decoded.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs only need the standard library and pandas; ship them to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HTML_SPACE = re.compile(r"[ \t\n\f\r]+")
TITLE_CLASS = "page-title"


class _TitleFinder(HTMLParser):
    """Collects the text of the first h1 whose class list holds the title class."""

    def __init__(self, wanted_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.wanted = wanted_class
        self.depth = 0
        self.found = False
        self.done = False
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done or tag != "h1":
            return
        if self.depth:
            self.depth += 1
            return
        classes = next((v for k, v in attrs if k == "class"), None)
        if classes is not None and self.wanted in _HTML_SPACE.split(classes):
            self.depth = 1
            self.found = True

    def handle_endtag(self, tag):
        if self.depth and tag == "h1":
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.depth and not self.done:
            self.parts.append(data)


def title_text(html: str | None, wanted_class: str = TITLE_CLASS) -> str | None:
    """Stripped text of the first ``h1`` carrying ``wanted_class``, '' when empty, None when absent."""
    if html is None:
        return None
    finder = _TitleFinder(wanted_class)
    finder.feed(html)
    finder.close()
    return "".join(finder.parts).strip() if finder.found else None


class _ImageSources(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.sources: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "img":
            return
        for key, value in attrs:
            if key == "src":
                self.sources.append("" if value is None else value)
                return


def image_sources(html: str | None) -> list[str] | None:
    """``src`` of every ``img`` that has one, in document order, undecoded paths kept as written."""
    if html is None:
        return None
    parser = _ImageSources()
    parser.feed(html)
    parser.close()
    return parser.sources


# scheme, authority, path, query and fragment of an address; all but the path may be absent
_ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """``path``, empty or starting with '/', with its '.' and '..' steps taken."""
    steps = path.split("/")
    taken: list[str] = []
    for step in steps:
        if step == "..":
            taken[1:] = taken[1:-1]
        elif step != ".":
            taken.append(step)
    return "/".join(taken + [""] if steps[-1] in (".", "..") else taken)


def web_address(reference: str, page: str) -> str | None:
    """``reference`` as a browser on ``page`` reads it (RFC 3986, section 5.2); None unless that is an http(s) address."""
    scheme, host, path, query, fragment = _ADDRESS.fullmatch(reference).groups()
    if scheme is None:
        scheme, page_host, page_path, page_query, _ = _ADDRESS.fullmatch(page).groups()
        if host is None:
            host = page_host
            if not path:
                path, query = page_path, page_query if query is None else query
            elif not path.startswith("/"):
                path = page_path[: page_path.rfind("/") + 1] + path if page_path else "/" + path
    if scheme is None or scheme.lower() not in ("http", "https") or host is None:
        return None
    end = "".join(mark + part for mark, part in (("?", query), ("#", fragment)) if part is not None)
    return f"{scheme}://{host}{_without_dots(path)}{end}"


def picture_addresses(page: str, html: str | None) -> list[str] | None:
    """The distinct http(s) addresses of the images of ``html``, fetched from ``page``."""
    if html is None:
        return None
    written = [source.strip() for source in image_sources(html)]
    return sorted({web_address(source, page) for source in written if source} - {None})


@F.pandas_udf(T.ArrayType(T.StringType()))
def page_pictures(page: pd.Series, html: pd.Series) -> pd.Series:
    """Picture addresses of each page body (see ``picture_addresses``)."""
    return pd.Series([picture_addresses(*row) for row in zip(page, html)], dtype=object)


@F.pandas_udf(T.StringType())
def page_title(html: pd.Series) -> pd.Series:
    """Product name of each page body (see ``title_text``)."""
    return html.map(title_text)


@F.pandas_udf(T.ArrayType(T.StringType()))
def page_images(html: pd.Series) -> pd.Series:
    """Image sources of each page body (see ``image_sources``)."""
    return html.map(image_sources)
