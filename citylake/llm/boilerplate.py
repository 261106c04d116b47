"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and footers.

Line frequency is measured per site, so a footer is removed whether the site has ten pages or ten
million, while a line that is only common across the web is kept. This module uses only built-in
Spark expressions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.arrays import let
from citylake.llm.columns import WHITESPACE_PATTERN, text_or_empty, salted_join_lookup
from citylake.sources.paths import stored

MAX_RATIO = 0.1
MIN_PAGES = 5

_WHITESPACE = " \t\x0b\x0c\r"
_HIDDEN_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)\b.*?(?:</\1\s*>|\z)"
)
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|tr|ul)\b[^<>]*+>"
)
_ANY_TAG_PATTERN = r"<[/!a-zA-Z][^<>]*+>"


def html_to_text(html: Column | str) -> Column:
    """Extract a page's visible text, one line per block element. HTML entities are not decoded."""
    normalized = F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_MARKUP_PATTERN, " "),
        f"{WHITESPACE_PATTERN}+",
        " ",
    )
    plain_text = F.regexp_replace(
        F.regexp_replace(normalized, _BLOCK_TAG_PATTERN, "\n"), _ANY_TAG_PATTERN, ""
    )
    lines = F.transform(F.split(plain_text, "\n"), lambda line: F.trim(line))
    return F.array_join(F.array_remove(lines, ""), "\n")


def remove_boilerplate(
    pages: DataFrame,
    site_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear in more than ``max_ratio`` of their site's pages.

    A line must also appear in at least ``min_pages`` pages, so small sites do not lose all their
    content. Each row is a page. Lines are trimmed for comparison and counted once per page. Blank
    lines and pages with a null or empty ``site_col`` are unchanged, and null text stays null. Adds
    or replaces ``n_lines`` (the count before removal) and ``n_removed_lines``; other columns pass
    through. Text is never truncated, and empty input produces empty output.

    With ``copies_count_once``, identical texts within a site count as one page. A heavily
    duplicated article is then left intact, so that deduplication can keep one copy.
    """
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(F.split(text_or_empty(), "\n"), _line_hash))
    )
    hashed_pages = pages.filter(F.col(site_col).cast("string") != "").select(
        F.col(site_col).alias("site"),
        F.xxhash64(text_or_empty()).alias("text"),
        line_hashes.alias("lines"),
    )
    pages_to_count = stored(
        hashed_pages.dropDuplicates(["site", "text"])
        if copies_count_once
        else hashed_pages
    )
    boilerplate_by_site = stored(
        _find_boilerplate_hashes(pages_to_count, max_ratio, min_pages)
    )

    removed_count = F.greatest(F.col("n_lines") - F.array_size("text"), F.lit(0))
    return salted_join_lookup(
        pages, F.col(site_col), boilerplate_by_site, _filter_boilerplate_lines
    ).withColumns(
        {"text": F.array_join("text", "\n"), "n_removed_lines": removed_count}
    )


def _line_hash(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(_WHITESPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _find_boilerplate_hashes(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site (``key``) with the sorted hashes of its boilerplate ``lines``.

    The array size is bounded by the site's average lines per page divided by ``max_ratio``,
    regardless of its page count.
    """
    page_counts = stored(
        hashed_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    return (
        hashed_pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(page_counts, "site")
        .filter(F.col("pages") / F.col("site_pages") > max_ratio)
        .transform(stored)
        .groupBy(F.col("site").alias("key"))
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def _filter_boilerplate_lines(boilerplate: Column) -> dict[str, Column]:
    """Return ``text`` as an array of non-boilerplate lines, and the original count as ``n_lines``."""
    boilerplate_hashes = boilerplate["lines"]
    lines = F.split("text", "\n")
    content_lines = F.filter(
        lines,
        lambda line: ~let(
            _line_hash(line), partial(_sorted_array_contains, boilerplate_hashes)
        ),
    )
    return {
        "text": F.when(boilerplate_hashes.isNull(), lines).otherwise(content_lines),
        "n_lines": F.when(F.col("text") != "", F.size(lines)).otherwise(0).cast("long"),
    }


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Return whether a non-empty sorted array contains ``value``, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.floor(F.log2(F.size(sorted_array))), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)).eqNullSafe(
        value
    )
