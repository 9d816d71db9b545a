import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, make_df, values
from tillhouse.llm.kneser_ney import CharacterModel, character_ngrams
from tillhouse.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    train_identifier,
)


def fit_character_model(text):
    return CharacterModel.fit(
        *np.unique(character_ngrams(pa.array([text]))[0], return_counts=True)
    )


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability using its recursive definition."""
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(60, seed, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "aa"), ("42", "dd"), ("kalo", None)]
    return train_identifier(make_df(spark, "text string, lang string", rows))


def test_model_matches_reference_kneser_ney():
    def extract_ngrams(text):
        padded = f"^^ {text} "
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    train_text = generate_text(80, 0)
    test_text = f"{generate_text(10, 1)} qxz"
    expected = [
        -math.log2(reference_probability(Counter(extract_ngrams(train_text)), ngram))
        for ngram in extract_ngrams(test_text)
    ]
    assert fit_character_model(train_text).bits(
        character_ngrams(pa.array([test_text]))[0]
    ) == pytest.approx(expected, abs=1e-4)


def test_conditional_probabilities_sum_to_one():
    model = fit_character_model(generate_text(200, 0))
    for ngram in character_ngrams(pa.array(["kalo qx"]))[0]:
        assert np.exp2(
            -model.bits(ngram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64))
        ).sum() == pytest.approx(1)


def test_ngrams_ignore_adjacent_texts_case_and_punctuation():
    batch_ngrams, lengths = character_ngrams(pa.array(["first", "", "a", "KALO,  mi!"]))
    assert lengths.tolist() == [6, 0, 2, 8]
    assert (
        batch_ngrams[8:].tolist() == character_ngrams(pa.array(["kalo mi"]))[0].tolist()
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    cases = [
        (language, num_words) for language in SYLLABLES for num_words in range(3, 90, 3)
    ]
    known_texts = [
        generate_text(num_words, 1000 + num_words, language)
        for language, num_words in cases
    ]
    unknown_texts = [
        "the quick brown fox jumps over the lazy dog " * 3,
        "これは日本語の文です",
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, known_texts + unknown_texts), identifier),
        "lang_pred",
        "rejected",
        "score",
    )
    assert [predictions[i][:2] for i in range(len(known_texts))] == [
        (language, False) for language, _ in cases
    ]
    assert all(predictions[i][1] for i in range(len(known_texts), len(predictions)))
    assert all(0 < score <= 1 for _, _, score in predictions.values())


def test_handles_edge_case_rows(spark, identifier):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 34 ́",
            generate_text(2000, 0, "aa") + generate_text(300_000, 0, "bb"),
        ],
        lang=None,
    )
    result = identify_languages(
        with_clashing_columns(docs.union(docs), "score", "lang_pred"), identifier
    )
    expected = [("und", 0, True, "mine")] * 3 + [("bb", 1, False, "mine")]
    assert row_multiset(
        result.select("lang_pred", "score", "rejected", "result")
    ) == row_multiset(expected * 2)
    assert identify_languages(documents(spark, []), identifier).collect() == []


def test_ties_resolve_to_first_language():
    languages, scores, *_ = LanguageIdentifier(
        dict.fromkeys("ab", fit_character_model("kalo"))
    ).score(pa.array(["kalo"]))
    assert (languages[0], scores[0]) == ("a", 0.5)


def test_accepts_text_with_letters_when_trained_without_labels(spark):
    docs = documents(spark, ["kalo", None], lang=None)
    result = identify_languages(docs, train_identifier(docs)).orderBy("doc_id")
    assert values(result, "lang_pred", "rejected") == [("und", False), ("und", True)]
