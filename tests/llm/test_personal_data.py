"""Tests for PII sanitisation. All names, addresses and numbers are fictitious."""

import random
import re

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, explain_plan
from tillhouse.llm.personal_data import sanitise


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(card_digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@.-_+ ()é😀\n",
        "a",
        "x@y.z",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "1.2",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    texts += ["a@b.c_d@e.f", " ".join(f"u{i}@example.org" for i in range(1000))]
    # A term's disclosure score cannot exceed 1.0, so only regex matches produce spans.
    spans_by_id = collect_by_id(
        sanitise(documents(spark, texts), max_disclosure=1.0), "spans"
    )
    assert [list(map(tuple, spans_by_id[i])) for i in range(len(texts))] == list(
        map(plain_spans, texts)
    )


def test_generalises_or_removes_identifying_terms(spark, capsys):
    clean_texts = [f"Write to Kowloon, {generate_text(5, seed)}" for seed in range(60)]
    filler = " Write to" * 6
    pii_texts = [
        f"Write to Kowalski, Zyxton{filler} K@example.org{'!' * i}" for i in range(3)
    ]
    result = sanitise(
        documents(
            spark, [*pii_texts, f"Vexwick{filler} Quillfeather 10.1.2.3", *clean_texts]
        )
    )
    assert not re.search("Python|Pandas|Arrow", explain_plan(result, capsys))
    sanitised = collect_by_id(result, "sanitised", "spans")
    assert sanitised[1][0] == f"Write to Kow*, [REMOVED]{filler} [EMAIL]!"
    assert list(map(tuple, sanitised[1][1])) == [
        (80, 93, "email"),
        (9, 17, "generalised"),
        (19, 25, "removed"),
    ]
    assert sanitised[3][0] == f"[REMOVED]{filler} [REMOVED] [IP]"
    assert [sanitised[i + 4][0] for i in range(60)] == clean_texts


def test_fully_masks_identifying_terms_at_any_distance_from_entity(spark):
    gaps = [" " * width for width in (1, 35, 39, 40, 5000)]
    texts = [
        f"{i}Vexwick{gap}10.0.0.{i}{gap}{i}Quillfeather" for i, gap in enumerate(gaps)
    ]
    expected = [f"[REMOVED]{gap}[IP]{gap}[REMOVED]" for gap in gaps]
    filler = " Write to" * 20
    duplicate_texts = [f"Zyxton{filler} z@example.org"] * 3
    shared_email_texts = [f"{name}{filler} m@example.org" for name in ("Murk", "Oxbel")]
    expected += [f"[REMOVED]{filler} [EMAIL]"] * 5
    clean_texts = [f"Write to {generate_text(5, seed)}" for seed in range(60)]
    actual = collect_by_id(
        sanitise(
            documents(
                spark, [*texts, *duplicate_texts, *shared_email_texts, *clean_texts]
            )
        ),
        "sanitised",
    )
    assert actual == dict(enumerate(expected + clean_texts))


def test_handles_edge_case_rows(spark):
    long_texts = [
        "7" * 100_000,
        "1 " * 100_000,
        "a" * 100_000 + "@",
        "x@" + "a." * 100_000,
    ]
    docs = documents(spark, [None, "", "😀 root@10.0.0.1 😀", *long_texts])
    result = sanitise(
        with_clashing_columns(docs.union(docs), "spans", "digest", "found")
    )
    expected = [None, "", "😀 [EMAIL] 😀", *long_texts[:3], "[EMAIL]."]
    assert row_multiset(result.select("sanitised", "digest")) == row_multiset(
        [(text, "mine") for text in expected] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
