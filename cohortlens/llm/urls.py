"""URL parsing and normalisation, and extraction of canonical and redirect links from HTML."""

from __future__ import annotations

import re
import string
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    when,
)

from cohortlens.llm.frames import text_or_empty

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)(\?[^#]++)?"
_USERINFO_OR_DEFAULT_PORT_PATTERN = r"(?s)\A.*@|\.?(:(80|443)?)?\z"
# Comments and scripts are matched outside the extracted group, so tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|textarea)[\s>].*?(?:</\1|\z)"
    r"""|((?:link|meta|base)\s(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+))"""
)
_RELEVANT_TAG_PATTERN = r"(?i)\Abase|canonical|refresh"
_META_REFRESH_PATTERN = re.compile(r"(?is)\s*[\d.]+[\s;,]+(?:url\s*=\s*)?(.+)")
_HTTP_SCHEME_PATTERN = re.compile(r"(?i)https?://")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def host(url: Column) -> Column:
    """Extract the lowercased authority after the first `://`. Empty if there is no `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal. Null if there is no host.

    Strips the scheme, userinfo, default port, trailing dot of the host and fragment. An empty path
    becomes `/`.
    """
    normalised_host = nullif(
        regexp_replace(host(url), _USERINFO_OR_DEFAULT_PORT_PATTERN, ""), lit("")
    )
    normalised_path = when(path(url) == "", "/").otherwise(path(url))
    return concat(normalised_host, normalised_path, _extract_url_part(url, 3))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return each page's `url` as `source`, paired with each redirect or canonical `target`.

    Spark extracts the few relevant tags from the full `html`, and only those are sent to Python.
    Relative targets are resolved; unresolvable and non-HTTP(S) targets are dropped.
    """
    all_tags = regexp_extract_all(text_or_empty("html"), lit(_HTML_TAG_PATTERN), 2)
    tags = F.filter(all_tags, lambda tag: tag.rlike(_RELEVANT_TAG_PATTERN))
    # The explode blocks predicate pushdown, which would otherwise run the regex a second time.
    tags_df = pages.select(text_or_empty("url"), explode(array(tags))).toDF(
        "source", "of"
    )

    def resolve_targets(urls: pa.Array, tag_lists: pa.Array) -> pa.Array:
        target_lists = map(_targets, urls.to_pylist(), tag_lists.to_pylist())
        return pa.array(target_lists, pa.list_(pa.string()))

    resolved_targets = arrow_udf(resolve_targets, "array<string>").asNondeterministic()(
        "source", "of"
    )
    return tags_df.filter(size("of") > 0).select(
        "source", explode(resolved_targets).alias("target")
    )


class _AliasTagParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.base = ""
        self.targets: list[str] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        # If an attribute is duplicated, the first occurrence wins.
        values = {name: (value or "").strip() for name, value in reversed(attributes)}
        if tag == "base":
            self.base = self.base or values.get("href", "")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _META_REFRESH_PATTERN.match(values.get("content", "")):
                self.targets.append(refresh_match[1].strip("'\" "))


def _targets(url: str, tags: list[str]) -> list[str]:
    parser, resolved_urls = _AliasTagParser(), set()
    for tag in tags:
        parser.feed(f"<{tag}>")
        parser.reset()
    for target in filter(None, parser.targets):
        with suppress(ValueError):
            resolved_urls.add(urljoin(urljoin(url, parser.base), target))
    return sorted(filter(_HTTP_SCHEME_PATTERN.match, resolved_urls))
