"""Column expressions for parsing URLs and extracting redirects and canonical links from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Also match comments and scripts so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?i)^link(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)^meta(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^>]*?\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^\s"']+)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized URL without its scheme and fragment, or null if it has no host."""
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return when(
        extract_host(url) != "",
        concat(lit("://"), extract_host(url), path, _part(url, 3)),
    )


def extract_alias_references(html: Column) -> Column:
    """Return the distinct, unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    return array_remove(
        array_distinct(
            transform(regexp_extract_all(html, lit(_LINK_TAG_PATTERN)), extract_target)
        ),
        "",
    )


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve a reference against the ``base`` URL. Return null for targets with no host, such as ``mailto:``."""
    site_root = concat(lit("://"), extract_host(base))
    dot_segments = regexp_extract(reference, r"^(?:\.\.?/)*+", 0)
    path_segments = split(extract_path(base), "/")
    depth = greatest(
        size(path_segments) - 1 - regexp_count(dot_segments, lit(r"\.\.")), lit(1)
    )
    directory = array_join(F.slice(path_segments, 1, depth), "/")
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), lit(None))
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(site_root, reference))
        .when(
            reference.startswith("?"), concat(site_root, extract_path(base), reference)
        )
        .when(reference.startswith("#"), base)
        .otherwise(
            concat(
                site_root,
                directory,
                lit("/"),
                substr(reference, length(dot_segments) + 1),
            )
        )
    )


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
