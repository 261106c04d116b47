"""Detect credentials in text using known patterns and randomness tests on long tokens.

Each token is tested against the smallest encoding that contains all its symbols. Five tests are
combined into one statistic: chi-squared tests on symbols and on symbol classes, runs tests on
alphabet halves and on vowels, and a serial correlation test. The statistic stays small for random
strings and grows with length for benign tokens such as words, names and numbers. A token's p-value
is the probability that a benign token of the same length and encoding looks at least as random, so
it does not depend on the surrounding text. For each stratum (encoding and length bucket), a p-value
threshold is then computed over the whole corpus to control the false discovery rate.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.columns import text_or_empty
from citylake.sources.paths import stored

FALSE_DISCOVERY_RATE = 0.05

# Secret kind -> (regex, capture group holding the credential, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Letters in three frequency classes, from most to least common in Western languages.
_LOWERCASE_GROUPS = ("etainosr", "lcdhump", "fgbvywkxjqz")
_UPPERCASE_GROUPS = tuple(group.upper() for group in _LOWERCASE_GROUPS)
_DIGITS = string.digits
_CAPITALS = string.ascii_uppercase
_VOWELS = b"aeiou"


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into symbol classes (``kinds``), the most common in benign tokens first.

    ``departure`` is a lower bound on the mean per-symbol increase in a benign token's statistic.
    """

    kinds: tuple[str, ...]
    departure: float

    def statistics(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return each token's sum of squared z-scores over the five randomness tests."""
        symbols = "".join(self.kinds).encode()
        class_sizes = np.array([*map(len, self.kinds)])
        n_symbols = len(symbols)
        lengths = np.array([*map(len, tokens)])
        encoded = b"".join(tokens).translate(
            bytes.maketrans(symbols, bytes(range(n_symbols)))
        )
        symbol_ids = np.frombuffer(encoded, np.uint8)
        token_ids = np.repeat(range(len(tokens)), lengths)
        symbol_counts = np.bincount(
            token_ids * n_symbols + symbol_ids, None, len(tokens) * n_symbols
        ).reshape(-1, n_symbols)
        class_counts = np.add.reduceat(
            symbol_counts, arrays.counts_to_offsets(class_sizes)[:-1], axis=1
        )

        def sum_pairs_by_token(pair_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                token_ids[1:], pair_values * (token_ids[1:] == token_ids[:-1])
            )

        def compute_runs_score(symbol_mask: np.ndarray) -> np.ndarray:
            p_switch = 2 * symbol_mask.var()
            labels = symbol_mask[symbol_ids]
            variance = p_switch * (
                (lengths - 1) * (1 - p_switch) + (lengths - 2) * (1 - 2 * p_switch)
            )
            return (
                sum_pairs_by_token(labels[1:] != labels[:-1]) - p_switch * (lengths - 1)
            ) / variance**0.5

        standardized = (symbol_ids - (n_symbols - 1) / 2) / math.sqrt(
            (n_symbols**2 - 1) / 12
        )
        z_scores = (
            # Two-sided, because counts can also be too uniform, as in a spelled-out alphabet.
            _chi_squared_score(
                symbol_counts, np.outer(lengths, np.full(n_symbols, 1 / n_symbols))
            ),
            _chi_squared_score(
                class_counts, np.outer(lengths, class_sizes / n_symbols)
            ).clip(min=0),
            compute_runs_score(np.arange(n_symbols) < n_symbols / 2),
            compute_runs_score(np.isin([*symbols.lower()], [*_VOWELS])).clip(min=0),
            sum_pairs_by_token(standardized[1:] * standardized[:-1])
            / np.sqrt(lengths - 1),
        )
        return np.square(z_scores).sum(axis=0)


# Ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": Encoding((_DIGITS, "abcdef"), 0.8),
    "upper hex": Encoding((_DIGITS, "ABCDEF"), 0.8),
    "letters": Encoding(_LOWERCASE_GROUPS, 0.7),
    "upper letters": Encoding(_UPPERCASE_GROUPS, 0.7),
    "base32": Encoding((*_UPPERCASE_GROUPS, _DIGITS[2:8]), 1.0),
    "base36": Encoding((*_LOWERCASE_GROUPS, _DIGITS), 1.0),
    "upper base36": Encoding((*_UPPERCASE_GROUPS, _DIGITS), 1.0),
    "base52": Encoding((*_LOWERCASE_GROUPS, _CAPITALS), 1.4),
    "base62": Encoding((*_LOWERCASE_GROUPS, _CAPITALS, _DIGITS), 1.4),
    "base64": Encoding((*_LOWERCASE_GROUPS, _CAPITALS, _DIGITS + "+/"), 1.4),
    "base64url": Encoding((*_LOWERCASE_GROUPS, _CAPITALS, _DIGITS + "-_"), 1.4),
}

_MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}")
_SEGMENT_PATTERN = re.compile(rf"[A-Za-z0-9_-]{{{_MIN_TOKEN_LENGTH},}}")
_NUM_LENGTH_BUCKETS = 64
# For random strings, the statistic averages 4 and exceeds 30 only once in a few thousand samples.
_MEAN_IF_RANDOM, _MOST_IF_RANDOM = 4, 30
# A token's grade is its quantized p-value, floor(-4 * log2(p)), capped at this value.
_MAX_GRADE = 255
_INTEGER_FIELDS = ("start", "end", "secret_start", "stratum", "grade")
_FINDING_ARROW_TYPE = pa.struct(
    {"kind": "string", **dict.fromkeys(_INTEGER_FIELDS, "int32")}
)
_FINDINGS_TYPE = f"array<struct<kind string, {', '.join(f'{name} int' for name in _INTEGER_FIELDS)}>>"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``secrets``, sorted by start and then by kind.

    Each secret has a ``kind`` from ``SECRET_KINDS``, and a ``start`` and exclusive ``end`` in code
    points. The credential itself begins at ``secret_start``, which in an assignment comes after the
    variable name. Pattern matches are always reported, and matches of the same pattern never
    overlap. A token not fully covered by matches is reported if it is significant at
    ``false_discovery_rate``.

    Null and empty texts have no secrets, and long texts are never truncated. Duplicate rows and
    rows with null IDs are preserved, other columns are dropped, and empty input gives empty output.
    """
    findings_df = stored(docs.select("doc_id", _scan().alias("scan")))
    thresholds = _compute_grade_thresholds(findings_df, false_discovery_rate)
    return findings_df.select(
        "doc_id",
        _filter_significant_findings(F.col("scan"), thresholds).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each contiguous span of credentials in ``text`` with ``mask``. Null text stays null.

    The texts are scanned twice to avoid shuffling them.
    """
    thresholds = _compute_grade_thresholds(
        docs.select(_scan().alias("scan")), false_discovery_rate
    )

    def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                text and mask.join(_split_around_secrets(text, doc_secrets))
                for text, doc_secrets in pairs
            ],
            "string",
        )

    secrets = _filter_significant_findings(_scan(), thresholds)
    return docs.withColumn("text", F.arrow_udf(redact_batch, "string")("text", secrets))


def _split_around_secrets(text: str, secrets: list[dict]) -> Iterator[str]:
    """Yield the parts of ``text`` before, between and after the credentials."""
    max_end = -1
    for start, end in sorted(
        (secret["secret_start"], secret["end"]) for secret in secrets
    ):
        if start > max_end:
            yield text[max(max_end, 0) : start]
        max_end = max(max_end, end)
    yield text[max(max_end, 0) :]


def _compute_grade_thresholds(
    findings_df: DataFrame, false_discovery_rate: float
) -> Column:
    """Return an array of the minimum significant grade per stratum (encoding and length bucket).

    Applies the Benjamini-Hochberg procedure to a histogram of the grades, whose size is independent
    of the corpus size.
    """
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy(F.desc("grade"))
    cumulative_fraction = F.sum("count").over(cumulative_window) / F.sum("count").over(
        stratum_window
    )
    min_grades = dict(
        findings_df.select(F.inline("scan"))
        .filter(F.col("kind") == RANDOM_KIND)
        .groupBy("stratum", "grade")
        .count()
        .withColumn(
            "holds",
            F.pow(2, -F.col("grade") / 4) <= false_discovery_rate * cumulative_fraction,
        )
        .filter("holds")
        .groupBy("stratum")
        .min("grade")
        .collect()
    )
    strata = range(len(ENCODINGS) * _NUM_LENGTH_BUCKETS)
    return F.lit(
        np.array(
            [min_grades.get(stratum, _MAX_GRADE + 1) for stratum in strata], np.int32
        )
    )


def _filter_significant_findings(findings: Column, thresholds: Column) -> Column:
    def is_significant(finding: Column) -> Column:
        return (finding["kind"] != RANDOM_KIND) | (
            finding["grade"] >= F.get(thresholds, finding["stratum"])
        )

    return F.transform(
        F.filter(findings, is_significant),
        lambda finding: finding.dropFields("stratum", "grade"),
    )


def _scan() -> Column:
    return arrays.map_texts(
        F.make_valid_utf8(text_or_empty()), _scan_block, _FINDINGS_TYPE
    )


def _scan_block(texts: list[bytes]) -> pa.Array:
    """Return the pattern matches and graded tokens of each text.

    Arrow's regex matcher is fast but returns no offsets, so it serves as a prefilter for ``re``.
    """
    text_array = pa.array(texts, pa.large_binary())
    patterns = [
        *(pattern for pattern, _, _ in PATTERNS.values()),
        _TOKEN_PATTERN.pattern,
    ]
    prefilter_hits = zip(
        *[
            pc.match_substring_regex(text_array, pattern).to_pylist()
            for pattern in patterns
        ]
    )
    findings, tokens = [], []
    for text_bytes, pattern_hits in zip(texts, prefilter_hits):
        text = text_bytes.decode() if any(pattern_hits) else ""
        matches = [
            (kind, match.start(), match.end(), match.start(group), None, None)
            for (kind, (pattern, group, min_length)), has_match in zip(
                PATTERNS.items(), pattern_hits
            )
            if has_match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        if pattern_hits[-1]:
            is_matched = bytearray(len(text))
            for _, start, end, *_ in matches:
                is_matched[start:end] = b"\1" * (end - start)
            tokens += [
                (token, matches, is_matched) for token in _TOKEN_PATTERN.finditer(text)
            ]
        findings.append(matches)

    for (token, doc_findings, is_matched), stratum, grade in _grade_token_segments(
        tokens
    ):
        if 0 in is_matched[token.start() : token.end()]:
            doc_findings.append(
                (RANDOM_KIND, *token.span(), token.start(), stratum, grade)
            )
    sorted_findings = [
        sorted(doc_findings, key=lambda x: (x[1], SECRET_KINDS.index(x[0])))
        for doc_findings in findings
    ]
    return pa.array(sorted_findings, pa.list_(_FINDING_ARROW_TYPE))


def _grade_token_segments(tokens: list[tuple]) -> Iterator[tuple]:
    """Yield each token, or its long path segments, with a stratum and a grade.

    A path that is not random as a whole may still contain a key, so its segments are graded
    separately. Each token is a tuple of a regex match followed by its context.
    """
    segments = []
    for token, stratum, p_value in zip(
        tokens, *compute_p_values([match[0] for match, *_ in tokens])
    ):
        match, *context = token
        is_path = p_value == 1 and not _SEGMENT_PATTERN.fullmatch(match[0])
        if parts := is_path and [
            *_SEGMENT_PATTERN.finditer(match.string, *match.span())
        ]:
            segments += [(part, *context) for part in parts]
        elif stratum >= 0:
            yield token, stratum, int(
                -4 * math.log2(max(p_value, 2 ** (-_MAX_GRADE / 4)))
            )
    if segments:
        yield from _grade_token_segments(segments)


def compute_p_values(tokens: Sequence[str]) -> tuple[list[int], list[float]]:
    """Return each token's stratum (-1 if no encoding matches) and p-value.

    The square root of a benign token's statistic is modeled as normal with unit variance, which
    holds approximately for a noncentral chi-squared variable. Tokens that clearly fail the
    randomness tests get a p-value of 1.
    """
    token_array = pa.array(tokens, pa.large_binary())
    strata = np.full(len(tokens), -1)
    z_scores = np.full(len(tokens), np.inf)
    for encoding_id, encoding in enumerate(ENCODINGS.values()):
        has_invalid_symbol = pc.match_substring_regex(
            token_array, f"[^{re.escape(''.join(encoding.kinds))}]"
        )
        indices = np.flatnonzero(
            (strata < 0) & ~has_invalid_symbol.to_numpy(zero_copy_only=False)
        )
        if not len(indices):
            continue
        lengths = pc.binary_length(token_array.take(indices)).to_numpy()
        statistics = encoding.statistics(token_array.take(indices).to_pylist())
        benign_mean = np.sqrt(_MEAN_IF_RANDOM + encoding.departure * lengths)
        z_scores[indices] = np.where(
            statistics > _MOST_IF_RANDOM, np.inf, statistics**0.5 - benign_mean
        )
        strata[indices] = encoding_id * _NUM_LENGTH_BUCKETS + (
            2 * np.log2(lengths)
        ).astype(int)
    return strata.tolist(), [
        math.erfc(-z_score / math.sqrt(2)) / 2 for z_score in z_scores.tolist()
    ]


def _chi_squared_score(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's chi-squared statistic as a z-score (Wilson-Hilferty approximation)."""
    dof = observed.shape[1] - 1
    statistic = ((observed - expected) ** 2 / expected).sum(axis=1)
    variance = 2 / (9 * dof)
    return (np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
