"""Brute-force reference implementations used to verify the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from os.path import commonprefix
from statistics import NormalDist, mean, pstdev


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def ngrams(values, n: int) -> list[tuple]:
    return [tuple(values[i : i + n]) for i in range(len(values) - n + 1)]


def measurements(text) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def near_duplicate_groups(texts, shingle_words: int) -> list[tuple]:
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingles = [
        set(ngrams(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, shingles), groups))


def benchmark_overlaps(texts, items, window: int) -> list[tuple]:
    """Return each text's word count, matched word count and matching benchmark item IDs."""

    def tokenize(text) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(window, len(words))):
                ids_by_ngram[ngram].add(str(item_id))
    widths, results = set(map(len, ids_by_ngram)), []
    for words in map(tokenize, texts):
        matched_positions, item_ids = set(), set()
        for width in widths:
            for i, ngram in enumerate(ngrams(words, width)):
                if ngram in ids_by_ngram:
                    matched_positions.update(range(i, i + width))
                    item_ids |= ids_by_ngram[ngram]
        results.append((len(words), len(matched_positions), sorted(item_ids)))
    return results


def without_repeats(texts, min_length: int) -> list[tuple]:
    """Remove repeated substrings and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def maximal_repeats(texts, min_length: int) -> list[tuple]:
    """Return the length and positions of each repeat that cannot be extended at all occurrences."""
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            occurrences[text[start:end]].append((doc_id, start))
    extensible = {
        trimmed
        for substring, positions in occurrences.items()
        for trimmed in (substring[1:], substring[:-1])
        if trimmed and len(occurrences[trimmed]) == len(positions)
    }
    return sorted(
        (len(substring), positions)
        for substring, positions in occurrences.items()
        if len(substring) >= min_length
        and len(positions) > 1
        and substring not in extensible
    )


def long_maximal_repeats(texts: dict, min_length: int) -> list[tuple]:
    """Like ``maximal_repeats``, but on bytes, extending each repeated window to the right."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    windows = defaultdict(list)
    for key, data in encoded.items():
        for i in range(len(data) - min_length + 1):
            windows[data[i : i + min_length]].append((key, i))
    repeats = []
    stack = [positions for positions in windows.values() if len(positions) > 1]
    while stack:
        positions, extensions = stack.pop(), defaultdict(list)
        if len({encoded[key][i - 1] if i else (key,) for key, i in positions}) > 1:
            length = len(commonprefix([encoded[key][i:] for key, i in positions]))
            repeats.append((length, sorted(positions)))
            for key, i in positions:
                extensions[encoded[key][i + length : i + length + 1] or key].append(
                    (key, i)
                )
            stack += extensions.values()
    return sorted(repeats)


def classify_url(url, rules) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def without_boilerplate(texts, sites, max_ratio: float, min_pages: int) -> list:
    def trim(line: str) -> str:
        return line.strip(" \t\x0b\x0c\r")

    pages_per_site = Counter(sites)
    pages_per_line = Counter(
        (site, line)
        for text, site in zip(texts, sites)
        for line in set(map(trim, (text or "").split("\n")))
    )

    def should_keep(site, line: str) -> bool:
        count = pages_per_line[site, trim(line)]
        return not (
            site
            and trim(line)
            and count >= min_pages
            and count / pages_per_site[site] > max_ratio
        )

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(site, line))
        for text, site in zip(texts, sites)
    ]


def mix_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        budget = share * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: w and budget * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def find_pattern_secrets(text) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def randomness_statistic(token: str, char_classes) -> float:
    alphabet = "".join(char_classes)
    length = len(token)

    def chi_squared_score(groups) -> float:
        observed = [sum(map(token.count, group)) for group in groups]
        expected = [length * len(group) / len(alphabet) for group in groups]
        dof = len(groups) - 1
        reduced_chi2 = sum((o - e) ** 2 / e for o, e in zip(observed, expected)) / dof
        return (reduced_chi2 ** (1 / 3) - (1 - 2 / (9 * dof))) / math.sqrt(
            2 / (9 * dof)
        )

    mu = mean(range(len(alphabet)))
    sigma = pstdev(range(len(alphabet)))
    standardized = [(alphabet.index(symbol) - mu) / sigma for symbol in token]
    n_runs = len([*groupby(value > 0 for value in standardized)])
    vowel_runs = len([*groupby(symbol in "aeiou" for symbol in token.lower())])
    p_vowel = mean(symbol in "aeiou" for symbol in alphabet.lower())
    pq = p_vowel * (1 - p_vowel)
    vowel_variance = 2 * pq * (2 * length - 3) - 4 * pq**2 * (3 * length - 5)
    z_scores = (
        chi_squared_score(alphabet),
        max(chi_squared_score(char_classes), 0),
        (n_runs - (length + 1) / 2) / math.sqrt((length - 1) / 4),
        max((vowel_runs - 1 - 2 * pq * (length - 1)) / math.sqrt(vowel_variance), 0),
        sum(a * b for a, b in pairwise(standardized)) / math.sqrt(length - 1),
    )
    return sum(z**2 for z in z_scores)


def find_random_tokens(tokens, encodings, rate: float) -> set:
    """Return the tokens selected by Benjamini-Hochberg per stratum, with p-values rounded up."""
    strata, discoveries = defaultdict(list), set()
    for token in tokens:
        encoding = next(
            enc for enc in encodings if set(token) <= set("".join(enc.kinds))
        )
        statistic = randomness_statistic(token, encoding.kinds)
        null_dist = NormalDist(math.sqrt(4 + encoding.departure * len(token)))
        p_value = null_dist.cdf(math.sqrt(statistic)) if statistic <= 30 else 1
        rounded_p = 2 ** (math.ceil(4 * math.log2(max(p_value, 1e-15))) / 4)
        strata[encoding, int(2 * math.log2(len(token)))].append((rounded_p, token))
    for ranked in map(sorted, strata.values()):
        passing = [
            rank
            for rank, (p, _) in enumerate(ranked, 1)
            if p <= rate * rank / len(ranked)
        ]
        discoveries |= {token for _, token in ranked[: max(passing, default=0)]}
    return discoveries


def remove_duplicate_passages(rows, width: int) -> list[tuple]:
    """Return the word count, removed spans and remaining text for each (doc_id, text) row."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for ngram in ngrams(split_words(text), width):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams(words, width)):
            if first_doc_by_ngram[ngram] != doc_id:
                mask[i : i + width] = b"\1" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        deduped_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        results.append((len(words), spans, deduped_text))
    return results


def spelling_groups(counts: dict, min_ratio: int = 5) -> list[tuple]:
    """Return (word, correction, root, count, neighbor count, correction count) for each word."""
    neighbors = defaultdict(set)
    wildcard_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            wildcard_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in wildcard_index.items():
        for word in words:
            neighbors[word] |= words - {word}
            if prefix + suffix in counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)

    def correct(word):
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if counts.get(best, 0) >= min_ratio * counts[word] else None

    def find_root(word):
        return word if correct(word) is None else find_root(correct(word))

    return [
        (
            word,
            correct(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(correct(word)),
        )
        for word, count in sorted(counts.items())
    ]


def find_turn_faults(rows) -> list[tuple]:
    """Return (role, text, first fault) for each turn of a conversation, ordered by turn number."""
    turns, seen = [], set()
    for _, role, text in sorted(
        rows, key=lambda row: [(v is not None, v) for v in row]
    ):
        faults = {
            "blank": not split_words(text),
            "duplicate": (role, text) in seen,
            "truncated": not "".join(split_words(text)).endswith((".", "!", "?")),
        }
        turns.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
        seen.add((role, text))
    return turns


def min_cost_repair(turns, pattern="(s?(ua)+)?", roles=("user", "assistant")) -> tuple:
    """Return the cost, audit string and lines of the minimum-cost repair.

    Candidates are extended one turn at a time. Among those that end in the same two roles, only
    the best so far can lead to the optimum, so the others are pruned.
    """
    suffixes = [
        "",
        *[role[0] for role in roles],
        *[a[0] + b[0] for a in roles for b in roles],
    ]

    def extend(repair: tuple, edit_cost: int, edit: str, role: str, text: str) -> tuple:
        cost, audit, initials, lines = repair
        return (
            cost + edit_cost,
            audit + edit,
            initials + role[0],
            [*lines, f"{role}:{text}"],
        )

    def prune(candidates: list) -> list:
        viable = [
            c
            for c in candidates
            if any(re.fullmatch(pattern, c[2] + suffix) for suffix in suffixes)
        ]
        return list(
            {repair[2][-2:]: repair for repair in sorted(viable, reverse=True)}.values()
        )

    def with_inserts(repairs: list) -> list:
        for _ in roles:
            extended = [
                extend(repair, 5, "I", role, "") for repair in repairs for role in roles
            ]
            repairs = prune(repairs + extended)
        return repairs

    repairs = [(0, "", "", [])]
    for role, text, fault in turns:
        candidates, penalty = [], 5 * (fault == "truncated")
        for repair in with_inserts(repairs):
            candidates.append((repair[0] + 2, repair[1] + "D", *repair[2:]))
            if fault in (None, "truncated"):
                candidates += [
                    extend(repair, penalty + 1, "R", new_role, text)
                    for new_role in roles
                ]
                candidates += [extend(repair, penalty, "K", role, text)] if role else []
        repairs = prune(candidates)
    cost, audit, _, lines = min(
        r for r in with_inserts(repairs) if re.fullmatch(pattern, r[2])
    )
    return cost, audit, lines


def conversation_report(rows) -> tuple:
    turns = find_turn_faults(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    fault_counts = Counter(fault for *_, fault in turns)
    initials = [(role or "")[:1] for role, *_ in turns]
    cost, audit, lines = min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(fault_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
