import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from citylake.llm.quality_model import (
    fit_additive_model,
    fit_quality,
    extract_features,
    with_quality,
)
from citylake.llm.toxicity import fit_toxicity, with_toxicity
from citylake.llm.training import sample_labelled_docs
from tests.helpers import create_df, values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

LABELS_SCHEMA = "doc_id long, label int"


def test_swap_penalty_prevents_neutral_identity_mentions_from_scoring_as_toxic(spark):
    # Synthetic, deliberately biased data: one group is mentioned almost only in toxic examples.
    rng = random.Random(7)
    insults = ["idiot", "moron", "clown", ""]
    toxic = [
        f"{random_text(n, 9)}. That muslim {rng.choice(insults)} left."
        for n in range(200)
    ]
    clean = [
        f"{random_text(n, 9)}. That christian baker left." for n in range(200, 1_000)
    ]
    docs_df = make_documents_df(spark, toxic + clean)
    labels_df = create_df(
        spark, LABELS_SCHEMA, list(enumerate([1] * len(toxic) + [0] * len(clean)))
    )
    probes = [
        b"She is Muslim.",
        b"She is Christian.",
        b"You idiot!",
        b"That christian idiot.",
    ]

    baseline = (
        fit_toxicity(docs_df, labels_df, swap_penalty=0).scores(probes).to_pylist()
    )
    debiased = fit_toxicity(docs_df, labels_df).scores(probes).to_pylist()
    assert baseline[0] > 0.5 > baseline[1]
    assert debiased[0] == pytest.approx(debiased[1], abs=0.01) and debiased[
        0
    ] < 0.3 < min(debiased[2:])


def test_toxicity_model_learns_every_insult_in_large_vocabulary(spark):
    # The insults are random strings of letters.
    rng = random.Random(8)
    insults = ["".join(rng.choices("bfgjkqvwxz", k=9)) for _ in range(600)]
    toxic = [f"{random_text(n, 8)} {insults[n % 600]}" for n in range(3_600)]
    clean = [random_text(-n, 9) for n in range(1, 14_000)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, list(enumerate([1] * len(toxic) + [0] * len(clean)))
    )
    model = fit_toxicity(make_documents_df(spark, toxic + clean), labels_df)
    held_out = [f"{random_text(insult, 8)} {insult}".encode() for insult in insults]
    assert (
        len(model.features) > 1_700 and min(model.scores(held_out).to_pylist()) >= 0.3
    )


def test_fit_toxicity_minimizes_reference_loss(spark):
    # Synthetic sentences of words too short to have stems. Three words correlate with the label.
    rng = random.Random(9)
    predictive_words = ["ugh", "oaf", "elf"]
    word_weights = {1: [3, 2, 3, 0, 9, 9], 0: [0.2, 0.1, 0.3, 3, 9, 9]}
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    words = [*predictive_words, "orc", "the", "sky"]
    texts = [
        " ".join(rng.choices(words, word_weights[label], k=4 + label))
        for label in labels
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, list(enumerate(labels)))
    model = fit_toxicity(
        make_documents_df(spark, texts), labels_df, [("elf", "orc")], swap_penalty=0.05
    )

    def reference_logit(params: list[float], text: str) -> float:
        counts = Counter(re.findall("[a-z]+", text.lower()))
        weighted_sum = sum(
            weight * counts[word] for word, weight in zip(predictive_words, params)
        )
        return params[-1] + weighted_sum * math.sqrt(230 / (counts.total() + 30))

    def reference_loss(params: list[float]) -> float:
        prior = math.log((sum(labels) + 0.1) / (labels.count(0) + 0.9))
        total = (
            sum(0.5 * w + 0.05 * w**2 for w in params[:-1])
            + 0.05 * (params[-1] - prior) ** 2
        )
        for text, label in zip(texts, labels):
            logit = reference_logit(params, text)
            total += math.log1p(math.exp(-logit if label else logit))
            for swapped in (text.replace("elf", "orc"), text.replace("orc", "elf")):
                total += 0.05 * (reference_logit(params, swapped) - logit) ** 2
        return total

    def model_logit(text: str) -> float:
        (score,) = model.scores([text.encode()]).to_pylist()
        return math.log(score / (1 - score))

    params = [
        *[
            (model_logit(word) - model.bias) / math.sqrt(230 / 31)
            for word in predictive_words
        ],
        model.bias,
    ]
    for text in (*texts[:20], "", "UGH, an oaf! " + "sky " * 500):
        assert model_logit(text) == pytest.approx(reference_logit(params, text))
    for perturbation in np.vstack([np.eye(4), -np.eye(4)]) * 0.01:
        assert reference_loss(params + perturbation) > reference_loss(params)


def test_pairwise_term_captures_feature_interaction():
    features = np.random.default_rng(8).random((6_000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model) -> float:
        return ((model.logits(features[4_000:]) > 0) == labels[4_000:]).mean()

    additive_model, pairwise_model = [
        fit_additive_model(features[:4_000], labels[:4_000], n, 30) for n in (0, 1)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(additive_model) < 0.6 and accuracy(pairwise_model) > 0.95


def plain_measurements(text: str) -> list[float]:
    data = text.encode()
    words = [word.encode() for word in brute_force.split_words(text)]
    char_classes = (
        rb"[A-Z]",
        rb"\d",
        rb"[][#*$%&|<>=_~^{}\\]",
        rb"[.,;:]",
        rb"[!?]",
        rb"\n",
    )
    ngrams = brute_force.ngrams(words, min(3, len(words))) if words else []
    word_metrics = len, lambda word: len(word) <= 3, lambda word: len(word) > 15
    return [
        *[
            len(re.findall(pattern, data)) / max(len(data), 1)
            for pattern in char_classes
        ],
        len(words),
        *[sum(map(metric, words)) / max(len(words), 1) for metric in word_metrics],
        *[len(set(items)) / max(len(items), 1) for items in (words, ngrams)],
    ]


def test_quality_features_and_scores_match_reference():
    rng = random.Random(10)
    separators = [" ", " ", ". ", "!\n", " #1 ", " É[X] "]
    texts = [
        random_text(n, 1 + n % 60, 30).replace(" ", rng.choice(separators))
        for n in range(300)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    encoded = [text.encode() for text in texts]
    expected_features = [*map(plain_measurements, texts)]
    assert extract_features(encoded).tolist() == expected_features

    labels = np.array([("#" in text) != (len(text) > 99) for text in texts], int)
    model = fit_additive_model(extract_features(encoded), labels, pairs=2, cycles=5)
    for row, score in zip(expected_features, model.scores(encoded).to_pylist()):
        logit = model.intercept
        for term in model.terms:
            bins = [
                sum(edges < row[feature])
                for feature, edges in zip(term.features, term.edges)
            ]
            logit += term.table[tuple(bins)]
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_sample_respects_limit_and_ignores_invalid_and_duplicate_labels(spark):
    docs_df = make_documents_df(spark, [f"text {i}" for i in range(30)])
    labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        *[(n, 0) for n in range(3, 30)],
    ]
    labels = create_df(spark, LABELS_SCHEMA, labels)
    sample = values(
        sample_labelled_docs(docs_df.union(docs_df), labels, 100), "doc_id", "label"
    )
    assert sample == [(2, 1), *[(n, 0) for n in range(3, 30)]]
    assert sample_labelled_docs(docs_df, labels, 5).count() == 5


@pytest.mark.parametrize(
    "fit, score, prior",
    [(fit_toxicity, with_toxicity, 0.1), (fit_quality, with_quality, 0.5)],
)
def test_scores_default_to_prior_without_labels(spark, fit, score, prior):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scores = values(
        score(docs_df, fit(docs_df, create_df(spark, LABELS_SCHEMA, []))), "score"
    )
    assert scores == pytest.approx([prior] * len(EDGE_CASE_TEXTS), abs=0.01)
