"""Language identification by selecting the character model with the lowest cross-entropy."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets
from tillhouse.llm.batches import with_computed_columns, iter_chunks
from tillhouse.llm.frames import lot, text_or_empty
from tillhouse.llm.kneser_ney import ORDER, CharacterModel, character_ngrams
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# Together with the per-language sample size, this bounds the size of the model sent to each task.
MAX_LANGUAGES = 500

# Below this many symbols, cross-entropy varies more from sampling noise than from topic or style.
_SHORT_TEXT_LENGTH = 100

# Minimum tolerance in bits per symbol, since small samples cannot reliably estimate a language's variance.
_MIN_TOLERANCE = 0.5

_GRAM_COUNT_COLUMNS = ["label", "gram", "n"]
_SCORE_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, mean cross-entropies (``usual``) and tolerances above the mean for long texts (``slack``)."""

    models: Mapping[str, CharacterModel]
    usual: Mapping[str, float] = field(default_factory=dict)
    slack: Mapping[str, float] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> list:
        """Return each text's predicted language, posterior, cross-entropy (bits per symbol) and symbol count."""
        ngrams, lengths = character_ngrams(texts)
        is_scorable = (lengths > 0) & bool(self.models)
        predictions = np.full(len(texts), UNDETERMINED, object)
        posterior, cross_entropy = np.zeros((2, len(texts)))
        if is_scorable.any():
            encoded = pc.dictionary_encode(ngrams)
            unique_ngrams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            starts = run_offsets(lengths)[is_scorable]
            bits = np.array(
                [
                    np.add.reduceat(model.bits(unique_ngrams)[codes], starts)
                    for model in self.models.values()
                ]
            )
            predictions[is_scorable] = np.array(list(self.models), object)[
                bits.argmin(axis=0)
            ]
            # Each symbol appears in several n-grams, so divide by the order to avoid overcounting evidence.
            posterior[is_scorable] = 1 / np.exp2((bits.min(axis=0) - bits) / ORDER).sum(
                axis=0
            )
            cross_entropy[is_scorable] = bits.min(axis=0) / lengths[is_scorable]
        return [
            predictions,
            posterior,
            pa.array(cross_entropy, mask=~is_scorable),
            lengths,
        ]


def train_identifier(
    docs: DataFrame,
    sample_bytes: int = 8_000_000,
    false_rejection_rate: float = 0.001,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on labelled documents and calibrate its rejection of unknown languages.

    Each model is fitted on a hash-based sample of complete, deduplicated texts, totalling about
    ``sample_bytes`` and capped at 80% of the language's data. The remaining labelled documents are
    held out for calibration, so that at most ``false_rejection_rate`` of the correctly classified
    ones are rejected. A language with no held-out text rejects nothing. Rows with a null label or
    no letters are ignored.
    """
    labelled_df = (
        docs.select(
            F.col(label_column).cast("string").alias("label"),
            text_or_empty(text_column).alias("text"),
        )
        .filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
        .withColumn("lot", lot(0, "text"))
    )
    language_stats = (
        labelled_df.groupBy("label")
        .agg(F.sum(F.octet_length("text")), F.min("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} holds more than {MAX_LANGUAGES} languages"
        )
    sample_fractions = {
        label: max(min(0.8, sample_bytes / total_bytes), min_sample_key)
        for label, total_bytes, min_sample_key in language_stats
    }
    in_sample = F.col("lot") <= _lookup_by_language(sample_fractions, "label")
    identifier = LanguageIdentifier(
        _fit_models(labelled_df.filter(in_sample).select("label", "text").distinct())
    )
    return _calibrate(identifier, labelled_df.filter(~in_sample), false_rejection_rate)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits per symbol), ``n_symbols`` and ``rejected``.

    Predictions use the full text and no other columns, in a single pass without a shuffle. Rejected
    texts still report their closest language, and ties are broken by label in code point order. Null
    texts and texts without letters are labelled ``und`` with score 0 and rejected. An identifier with
    no models labels every text ``und`` and rejects only those null or letterless texts. Duplicate
    rows get the same result, and empty input gives empty output. Existing columns with the same
    names as the added columns are replaced.
    """
    scored_df = with_computed_columns(
        docs, text_or_empty(text_column), identifier.score, _SCORE_SCHEMA
    )
    exceeds_tolerance = _excess_cross_entropy(identifier.usual) > _lookup_by_language(
        identifier.slack, "lang_pred"
    )
    return scored_df.withColumn(
        "rejected", F.coalesce(exceeds_tolerance, F.col("n_symbols") == 0)
    )


def _lookup_by_language(values: Mapping[str, float], language_column: str) -> Column:
    lookup_map = F.create_map(
        *(F.lit(item) for entry in values.items() for item in entry)
    )
    return lookup_map.cast("map<string, double>")[F.col(language_column)]


def _excess_cross_entropy(mean_cross_entropy: Mapping[str, float]) -> Column:
    """Return a text's cross-entropy minus its predicted language's mean, scaled down for short texts."""
    length_correction = 1 + F.sqrt(F.try_divide(F.lit(_SHORT_TEXT_LENGTH), "n_symbols"))
    return (
        F.col("cross_entropy") - _lookup_by_language(mean_cross_entropy, "lang_pred")
    ) / length_correction


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                ngrams, counts = np.unique(
                    character_ngrams(texts)[0], return_counts=True
                )
                yield pa.record_batch(
                    [pa.repeat(label, len(ngrams)), ngrams.view(np.int64), counts],
                    _GRAM_COUNT_COLUMNS,
                )


def _fit_models(train_df: DataFrame) -> dict[str, CharacterModel]:
    partial_counts_df = train_df.mapInArrow(
        _count_grams, "label string, gram long, n long"
    )
    counts = (
        partial_counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    models = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["label"], label))
        models[label] = CharacterModel.fit(
            language_counts["gram"].to_numpy().view(np.uint64),
            language_counts["n"].to_numpy(),
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    correct_df = with_computed_columns(
        holdout_df, F.col("text"), identifier.score, _SCORE_SCHEMA
    ).filter("lang_pred = label AND n_symbols > 0")
    by_language = materialize(
        correct_df.select("lang_pred", "cross_entropy", "n_symbols"), "calibration"
    ).groupBy("lang_pred")
    mean_cross_entropy = dict(
        by_language.agg(F.round(F.avg("cross_entropy"), 6)).collect()
    )
    quantile = F.percentile_approx(
        _excess_cross_entropy(mean_cross_entropy), 1.0 - false_rejection_rate, 100_000
    )
    tolerances = {
        language: max(value, _MIN_TOLERANCE)
        for language, value in by_language.agg(quantile).collect()
    }
    return replace(identifier, usual=mean_cross_entropy, slack=tolerances)
