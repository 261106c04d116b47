import random
import string

import pytest

from citylake.llm.secrets import ENCODINGS, RANDOM_KIND, find_secrets, redact_secrets
from tests.helpers import values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

# All credentials in this file are fake test data.
HEX_TOKEN = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def find_secret_spans(spark, texts) -> list[list[tuple]]:
    rows = values(find_secrets(make_documents_df(spark, texts)), "doc_id", "secrets")
    return [
        [(span["kind"], span["start"], span["end"]) for span in doc_spans]
        for _, doc_spans in rows
    ]


def test_pattern_detection_matches_brute_force(spark):
    rng = random.Random(5)
    parts = [
        HEX_TOKEN,
        HEX_TOKEN[1:],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "abcde",
    ]
    parts += ["=", "=", ": ", '"', " ", "𝔴", "\n"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "secret=token: abcdefgh"]
    actual = [
        [span for span in doc_spans if span[0] != RANDOM_KIND]
        for doc_spans in find_secret_spans(spark, texts)
    ]
    assert actual == [brute_force.find_pattern_secrets(text) for text in texts]


def test_detects_random_tokens_but_not_long_words(spark):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in (*alphabets, "0123456789ABCDEF")
        for length in (24, 40, 88) * 15
    ]
    non_secrets = [
        *[
            random_text(seed, 5).replace(" ", separator)
            for seed in range(100)
            for separator in ("", "_", "/")
        ],
        *[random_text(seed, 5).title().replace(" ", "") for seed in range(100)],
        *[string.ascii_letters + string.digits, "Ab1" * 12, "0" * 15 + "F" * 15],
    ]
    texts = [
        f"{token} {random_text(seed, 300)}"
        for seed, token in enumerate(keys + non_secrets)
    ]
    spans = find_secret_spans(spark, texts)
    true_positives = sum(
        doc_spans == [(RANDOM_KIND, 0, len(key))] for doc_spans, key in zip(spans, keys)
    )
    false_positives = sum(map(bool, spans[len(keys) :]))
    assert true_positives >= 0.9 * len(keys) and false_positives <= 0.05 * (
        true_positives + false_positives
    )
    assert not any(spans[-3:])


def fake_identifiers(count: int) -> list[str]:
    """Generate long code identifiers in lower, upper or title case, with or without underscores."""
    words = """
        get set default maximum buffer window query result table column value number of for with
        connection timeout server client request handler config file path user group key type
        """.split()
    rng = random.Random(7)
    styles = [str.lower, str.upper, str.title]
    return [
        rng.choice(["", "", "_"]).join(map(styles[n % 3], rng.sample(words, 7)))
        for n in range(count)
    ]


@pytest.mark.parametrize("name", ENCODINGS)
def test_randomness_statistics_match_brute_force(name):
    char_classes = ENCODINGS[name].kinds
    rng = random.Random(8)
    alphabets = ["".join(char_classes), char_classes[0], char_classes[-1][0]] * 10
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 99))) for alphabet in alphabets
    ]
    expected = [
        brute_force.randomness_statistic(token, char_classes) for token in tokens
    ]
    actual = ENCODINGS[name].statistics([token.encode() for token in tokens])
    assert actual == pytest.approx(expected, rel=1e-6)


def test_detects_keys_of_every_encoding_in_files_without_prose(spark):
    rng = random.Random(9)
    alphabets = ["".join(encoding.kinds) for encoding in ENCODINGS.values()]
    key_groups = [
        ["".join(rng.choices(alphabet, k=40)) for _ in range(100)]
        for alphabet in alphabets[1:]
    ]
    identifiers = [*fake_identifiers(1_000), string.ascii_lowercase]
    tokens = sum(key_groups, identifiers)
    spans = find_secret_spans(spark, [f"export DB_AUTH={token}" for token in tokens])
    detected = {
        token
        for token, doc_spans in zip(tokens, spans)
        if doc_spans == [(RANDOM_KIND, 15, 15 + len(token))]
    }

    assert detected == brute_force.find_random_tokens(
        tokens, ENCODINGS.values(), rate=0.05
    )
    assert all(len(detected.intersection(keys)) >= 90 for keys in key_groups)
    assert (
        len(detected.intersection(identifiers)) <= 0.05 * len(detected)
        and identifiers[-1] not in detected
    )


def test_detects_single_key_but_nothing_in_identifier_only_corpus(spark):
    assert find_secret_spans(spark, fake_keys(32, 1)) == [[(RANDOM_KIND, 0, 32)]]
    assert not any(find_secret_spans(spark, fake_identifiers(2_000)))


def fake_keys(length: int, count: int) -> list[str]:
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_detects_key_inside_path_of_ordinary_words(spark):
    keys = fake_keys(40, 30)
    folders = [
        random_text(seed, 12).replace(" ", "/") + "/" for seed in range(len(keys))
    ]
    texts = [
        f"{folder}{key} {random_text(key, 200)}" for folder, key in zip(folders, keys)
    ]
    expected = [[(RANDOM_KIND, len(folder), len(folder) + 40)] for folder in folders]
    assert find_secret_spans(spark, [*texts, *folders]) == expected + [[]] * len(
        folders
    )


def test_detects_key_longer_than_surrounding_text(spark):
    texts = [f"{key} {random_text(key, 40)}" for key in fake_keys(2_000, 10)]
    assert find_secret_spans(spark, texts) == [[(RANDOM_KIND, 0, 2_000)]] * len(texts)


def test_redaction_masks_credential_value_but_not_its_name(spark):
    texts = [
        f'é token = "{HEX_TOKEN}" and {FAKE_ACCESS_KEY}',
        "nothing here",
        None,
        "",
        HEX_TOKEN,
    ]
    redacted = values(redact_secrets(make_documents_df(spark, texts)), "doc_id", "text")
    expected = [
        'é token = "[SECRET]" and [SECRET]',
        "nothing here",
        None,
        "",
        "[SECRET]",
    ]
    assert redacted == list(enumerate(expected))
