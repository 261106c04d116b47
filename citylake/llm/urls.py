"""URL filtering with allowlists and blocklists of any size.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could equal, so
matching is an equi-join rather than a comparison against every rule. Only built-in Spark
expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.columns import salted_join_lookup
from citylake.sources.paths import stored

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"
_PREFIX_BYTES = 4


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path; a null or empty rule path matches every path. The longest rule takes
    precedence, with ties broken by the longer host and then in favour of blocking. Rules without a
    host or a valid verdict are ignored. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs are evaluated in
    full. All rows are preserved, the four added columns replace any existing ones with the same
    names, and empty input gives empty output.
    """
    unique_rules = stored(_deduplicate_rules(rules))
    # Only expand to label counts and path lengths found in the rules; the longest rule bounds both.
    label_counts, path_lengths = unique_rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    # Join on the part of the URL that a rule could match, so each distinct key is evaluated once.
    join_key = F.struct(
        F.substring_index("host", ".", -max(label_counts, default=1)).alias("host"),
        F.substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )
    parsed_df = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    candidates = _expand_url_expressions(
        parsed_df.select(join_key.alias("key")).distinct(), label_counts, path_lengths
    )
    best_rules = stored(_select_best_rules(candidates, unique_rules))
    return salted_join_lookup(
        parsed_df,
        join_key,
        best_rules,
        lambda match: {
            "rule": match["rule"],
            "verdict": F.coalesce(match["verdict"], F.lit(default)),
        },
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host and path, with its ``rule`` text, ``digest`` and ``blocks`` flag."""
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .withColumns(
            {"rule": F.concat("host", "path"), "digest": _digest("host", "path")}
        )
    )


def _expand_url_expressions(
    url_keys: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return the ``digest`` of every host-suffix and path-prefix combination for each URL key."""
    labels = F.split("key.host", r"\.")
    path = F.col("key.path")
    suffixes = F.transform(
        F.filter(
            F.lit(label_counts).cast("array<int>"),
            lambda count: count <= F.size(labels),
        ),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    prefixes = F.transform(
        F.filter(
            F.lit(path_lengths).cast("array<int>"),
            lambda length: length <= F.length(path),
        ),
        lambda length: F.left(path, length),
    )
    return (
        url_keys.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .select("key", _digest("suffix", "prefix").alias("digest"))
    )


def _select_best_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each URL key.

    Digest prefixes are small enough to broadcast even for a large rule list, so only candidates
    that pass the prefix semi-join are shuffled for the join on the full digest.
    """
    digest_prefix = F.substring("digest", 1, _PREFIX_BYTES).alias("short")
    prefix_matches = candidates.select("*", digest_prefix).join(
        rules.select(digest_prefix), "short", "left_semi"
    )
    precedence = F.struct(F.length("rule"), F.length("host"), "blocks", "rule")
    best_rules = (
        prefix_matches.join(rules, "digest")
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
    )
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    return best_rules.select("key", "best.rule", verdict.alias("verdict"))


def _digest(host: str, path: str) -> Column:
    # "#" cannot appear in a URL's host or path, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_LOWERCASE.upper(), _ASCII_LOWERCASE)
