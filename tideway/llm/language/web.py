"""Extract text, language tags and host components from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

_MAIN_CONTENT_PATTERN = r"(?is)(<(?:main|article)\b.*)"
# Match comments and boilerplate elements first, then any remaining tags and entities.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)"
)
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w{1,10};"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?([\w-]++)"""
_META_LANG_PATTERN = (
    r"""(?i)\bhttp-equiv=["']?content-language["']?\s++content=["']?([\w-]++)"""
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]*+)"
# Handles common second-level public suffixes under country-code TLDs, such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip markup and boilerplate, starting at the first ``<main>`` or ``<article>`` if any."""
    return regexp_replace(
        coalesce(_extract_group(html, _MAIN_CONTENT_PATTERN), html),
        f"{_BOILERPLATE_PATTERN}|{_MARKUP_PATTERN}",
        " ",
    )


def extract_markup_language(html: Column) -> Column:
    """Return the ``<html>`` language attribute, falling back to the Content-Language meta tag."""
    return coalesce(
        _extract_group(html, _HTML_LANG_PATTERN),
        _extract_group(html, _META_LANG_PATTERN),
    )


def parse_primary_language(tag: Column) -> Column:
    """Return the primary subtag (``de`` for ``de-CH`` or ``DE``), or null if invalid or ``und``."""
    return _extract_group(
        lower(trim(tag)), r"^(?!und|mis|mul|zxx)([a-z]{2,3})(?:[-_]|$)"
    )


def extract_url_levels(address: Column) -> list[Column]:
    """Return the suffix (TLD), registered domain and host of a URL or hostname; null if missing."""
    host = _extract_group(lower(trim(address)), _HOST_PATTERN)
    return [
        _extract_group(host, r"\.([a-z][a-z0-9-]*+)$"),
        _extract_group(host, _DOMAIN_PATTERN),
        host,
    ]


def _extract_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
