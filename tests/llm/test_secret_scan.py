"""Tests for secret scanning. All credentials are dummy values and grant no access."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, make_df
from tillhouse.llm.char_cnn import CharacterNetwork, Snippet
from tillhouse.llm.secret_examples import example_findings
from tillhouse.llm.secret_scan import default_scanner, scan_secrets, train_scanner

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    matches = [
        (m.start(), 0, m.end(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, m.end(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, m.end(), "hex")
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_preserves_rule_matches_regardless_of_model_prediction(spark):
    rng = random.Random(0)
    parts = [
        *" =:\"'é😀\n",
        "Token",
        "toKen=",
        "API_KEY=",
        "secret: ",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    spans_by_id = collect_by_id(scan_secrets(documents(spark, texts)), "spans")
    rule_spans = [
        [span[:3] for span in spans_by_id[i] if span.kind != "model"]
        for i in range(len(texts))
    ]
    assert rule_spans == list(map(plain_spans, texts))


def test_model_redacts_secrets_missed_by_rules_without_false_positives(spark):
    secrets = {
        "curl -H 'Authorization: Bearer {}' host": "q7Zt4LmX9vKd2RbW8yHn3JsP",
        "connect to postgres://admin:{}@db.example.org": "Tr4v!s9Qz#1",
        "she pasted {} into the chat": "ghp_u8Jd72LkQpZm4XcV9bNw1RtY6sHe3AfG5oKi",
    }
    clean_texts = [
        "see https://www.example.org/articles/2024 for more",
        "call getElementsByTagName on the node",
        "order 3f2a9c1e-7b4d-4e8a-9c21-5d6f7a8b9c0d has shipped",
        "write to kalomitanuserapo.34@mail7.example.com today",
        "pwd: ${DATABASE_PASSWORD}",
        generate_text(500, 0, "bb").upper(),
    ]
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + clean_texts
    actual = collect_by_id(scan_secrets(documents(spark, texts)), "redacted")
    assert [actual[i] for i in range(len(texts))] == [
        template.format("[SECRET]") for template in secrets
    ] + clean_texts


def test_recall_false_positive_rate_and_brier_score_on_unseen_findings():
    snippets, labels = zip(*example_findings(3000, seed=1))
    (probabilities, flagged), labels = default_scanner().judge(snippets), np.array(
        labels
    )
    assert flagged[labels].mean() > 0.96 and flagged[~labels].mean() < 0.01
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = CharacterNetwork.fit([Snippet("", "x", "")], np.array([True]), steps=0)
    network = CharacterNetwork(
        {name: values.astype(float) for name, values in untrained.weights.items()}
    )
    codes = rng.integers(256, size=(6, 64), dtype=np.uint8)
    labels = rng.random(6) < 0.5

    def compute_loss(name, delta):
        logits = CharacterNetwork(
            network.weights | {name: network.weights[name] + delta}
        ).forward(codes)["logits"]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(codes, labels).items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-3)


def test_scanner_learns_context_from_labelled_findings(spark):
    rng = random.Random(0)
    schema = "before string, value string, after string, is_secret boolean"
    rows = [
        (f"{word} ", rng.randbytes(10).hex(), None, word == "live")
        for word in ["live", "demo"] * 200
    ]
    scanner = train_scanner(
        make_df(spark, schema, [*rows, ("", None, "", True), ("", "x", "", None)]),
        recall=1,
    )
    probabilities, _ = scanner.judge(
        [Snippet(f"{word} ", "0a1b2c3d4e5f60718293", "") for word in ("live", "demo")]
    )
    assert probabilities[0] > 0.9 > 0.1 > probabilities[1]
    with pytest.raises(ValueError, match="Too few"):
        train_scanner(make_df(spark, schema, []))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    docs = documents(spark, [None, "", f"{long_text} token={'a1' * 50_000} end"])
    result = scan_secrets(with_clashing_columns(docs.union(docs), "spans", "redacted"))
    expected = [(text, "mine") for text in (None, "", f"{long_text} [SECRET] end")]
    assert row_multiset(result.select("redacted", "result")) == row_multiset(
        expected * 2
    )
    assert scan_secrets(documents(spark, [])).collect() == []
