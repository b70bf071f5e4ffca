"""Column expressions for parsing URLs and HTML. Null input returns an empty string."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# An unclosed element matches to the end of the input, which keeps matching time linear.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z))"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,10};"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lower-casing A-Z."""
    return translate(
        _group(url, _URL_PATTERN, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end."""
    return _group(url, _URL_PATTERN, 2)


def declared_language(html: Column) -> Column:
    """Extract the primary language tag of the `html` element, in lower case."""
    return lower(_group(html, _HTML_LANG_PATTERN, 1))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, stripping tags, scripts, comments, menus and footers."""
    content = regexp_replace(coalesce(html, lit("")), _BOILERPLATE_PATTERN, " ")
    return regexp_replace(content, _TAG_OR_ENTITY_PATTERN, " ")


def _group(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract(coalesce(text, lit("")), pattern, group)
