"""Information-theoretic sanitisation of personal data (PII), using only DataFrame functions.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking
them is not enough when surrounding words, such as a surname or a street, can re-identify the
entity. Following Sánchez and Batet, "C-sanitized" (2016), the fraction of an entity's information that a
term discloses is ``PMI(entity; term) / IC(entity)``, estimated from document frequencies.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import with_working_columns, restore_columns, text_or_empty
from tillhouse.llm.spans import (
    SPANS_TYPE,
    let,
    matches,
    filter_by_kind,
    placeholder,
    replace_spans,
)
from tillhouse.operators.id_sets import bloom_prefilter
from tillhouse.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_WORD = r"[\p{L}\p{M}\p{N}]+"

# A term is generalised to this many leading characters followed by an asterisk.
_STEM_LENGTH = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_digits(value)).between(13, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


# Regex and validator for each entity kind. The lookbehinds and possessive quantifiers do not affect
# what matches; they prevent quadratic backtracking and stack overflows on long character runs.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``, ordered by kind and then by start, and ``sanitised``, the text with those spans masked.

    Every match of :data:`RULES` is masked. In a document containing an entity, any term whose disclosure
    of it exceeds ``max_disclosure`` is also masked, wherever it appears. The term is generalised
    (``Kow*``) if the generalised form is within the threshold, and removed otherwise. Frequencies cover
    all documents, but those without an entity are never changed. Frequencies cannot distinguish a
    surname from an equally rare word, so both are masked.

    Null or empty text has no spans and is unchanged. Texts are scanned in full, and no other column
    is inspected. Duplicate rows count as separate documents but one distinct text, and get the same result.
    Empty input gives empty output. Existing columns with the added names are overwritten.
    """
    keyed_df = with_working_columns(
        docs,
        text=F.make_valid_utf8(text_column),
        digest=F.unhex(F.md5(text_or_empty(text_column))),
    )
    sensitive_df = _sensitive_texts(keyed_df)
    disclosing_terms_df = _disclosing_terms(
        keyed_df, _cooccurrences(sensitive_df), max_disclosure
    )

    empty_spans = F.array().cast(SPANS_TYPE)
    term_spans = [
        F.coalesce(filter_by_kind(F.col("added"), kind), empty_spans)
        for kind in (GENERALISED, REMOVED)
    ]
    findings_df = sensitive_df.join(
        _term_spans(sensitive_df, disclosing_terms_df), "digest", "left"
    )
    # Materialize before joining so adaptive query execution can split partitions skewed by duplicate texts.
    findings_df = materialize(
        findings_df.select("digest", F.concat("spans", *term_spans).alias("found")),
        "findings",
    )
    result_df = keyed_df.join(findings_df, "digest", "left").withColumn(
        "spans", F.coalesce("found", empty_spans)
    )
    result_df = result_df.withColumn(
        "sanitised", replace_spans(F.col("text"), F.col("spans"), _replacement)
    )
    return restore_columns(result_df, docs, "spans", "sanitised")


def _replacement(kind: Column, covered: Column) -> Column:
    return F.when(kind == GENERALISED, _generalise(covered)).otherwise(
        placeholder(kind)
    )


def _generalise(term: Column) -> Column:
    """Truncate a term to its prefix plus ``*``. Terms too short to truncate are unchanged."""
    return F.when(
        F.length(term) > _STEM_LENGTH,
        F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*")),
    ).otherwise(term)


def _extract_terms(text_column: str) -> Column:
    """Return the distinct lowercase words of a text and their generalisations."""
    words = F.transform(
        F.array_distinct(F.regexp_extract_all(text_column, F.lit(_WORD), 0)),
        lambda word: F.lower(word),
    )
    return let(
        words,
        lambda lowercase_words: F.array_union(
            lowercase_words, F.transform(lowercase_words, _generalise)
        ),
    )


def _find_mentions(text: Column, kind: str) -> Column:
    """Return the span and normalised entity value of each valid match."""
    pattern, is_valid = RULES[kind]

    def build_mention(match: Column) -> Column:
        entity = (
            _digits(match.value) if kind in ("card", "phone") else F.lower(match.value)
        )
        span = F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.lit(kind).alias("kind"),
        )
        return F.struct(span.alias("span"), entity.alias("entity"))

    return F.transform(
        F.filter(matches(text, pattern), lambda match: is_valid(match.value)),
        build_mention,
    )


def _sensitive_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text containing an entity, with entities replaced by spaces in ``masked``."""
    text, mentions = F.col("text"), F.col("mentions")
    mentions_df = docs.filter(text.rlike("[0-9@]")).withColumn(
        "mentions", F.concat(*(_find_mentions(text, k) for k in RULES))
    )
    deduplicated_df = (
        mentions_df.filter(F.size(mentions) > 0)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.first(text).alias("text"),
            F.first(mentions).alias("mentions"),
        )
    )
    columns = {
        "spans": mentions["span"],
        "entities": mentions["entity"],
        "masked": replace_spans(
            text,
            mentions["span"],
            lambda _, covered: F.repeat(F.lit(" "), F.length(covered)),
        ),
    }
    return materialize(
        deduplicated_df.withColumns(columns).drop("text", "mentions"), "sensitive"
    )


def _cooccurrences(sensitive_df: DataFrame) -> DataFrame:
    """Return one row for each ``subject`` and ``term`` pair in each text.

    Entities that occur in exactly the same texts have the same statistics and are grouped into one subject.
    The words of a duplicated contact list are therefore paired with one subject, not thousands of addresses.
    """
    text_entities_df = sensitive_df.select(
        "digest", "copies", F.explode(F.array_distinct("entities")).alias("entity")
    )
    subject = F.expr(
        "struct(bit_xor(xxhash64(digest)) AS hash, count(*) AS texts, sum(copies) AS documents)"
    )
    subjects_df = materialize(
        text_entities_df.groupBy("entity").agg(subject.alias("subject")), "subjects"
    )
    text_subjects_df = (
        text_entities_df.join(subjects_df, "entity")
        .groupBy("digest")
        .agg(F.collect_set("subject").alias("subjects"))
    )
    cooccurrences_df = (
        sensitive_df.join(materialize(text_subjects_df, "held"), "digest")
        .select(
            "digest",
            "copies",
            "subjects",
            F.explode(_extract_terms("masked")).alias("term"),
        )
        .select("digest", "copies", F.explode("subjects").alias("subject"), "term")
    )
    return materialize(cooccurrences_df, "meetings")


def _disclosing_terms(
    docs: DataFrame, cooccurrences_df: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return ``digest`` and ``term`` for each term that exceeds ``max_disclosure`` for an entity in the same text."""
    pair_counts_df = cooccurrences_df.groupBy("subject", "term").agg(
        F.sum("copies").alias("together")
    )
    # Count across all documents, but only for terms that co-occur with an entity.
    occurrences_df = bloom_prefilter(
        docs.select(F.explode(_extract_terms("text")).alias("term")),
        cooccurrences_df,
        ["term"],
    )
    frequencies_df = materialize(occurrences_df.groupBy("term").count(), "terms")

    information_content = F.log(docs.count() / F.col("subject.documents"))
    mutual_information = information_content + F.log(
        F.col("together") / F.greatest("count", "together")
    )
    disclosing_pairs_df = pair_counts_df.join(frequencies_df, "term", "left").filter(
        mutual_information > max_disclosure * information_content
    )
    disclosing_pairs_df = materialize(
        disclosing_pairs_df.select("subject", "term"), "revealing"
    )
    disclosing_terms_df = bloom_prefilter(
        cooccurrences_df, disclosing_pairs_df, disclosing_pairs_df.columns
    ).join(disclosing_pairs_df, disclosing_pairs_df.columns)
    return materialize(
        disclosing_terms_df.select("digest", "term").distinct(), "exposed"
    )


def _term_spans(sensitive_df: DataFrame, disclosing_terms_df: DataFrame) -> DataFrame:
    """Return the spans of each text's disclosing terms as ``added``. Other words are dropped before any shuffle."""
    words_df = bloom_prefilter(sensitive_df, disclosing_terms_df, ["digest"]).select(
        "digest", F.inline(matches(F.col("masked"), _WORD))
    )
    matched_df = (
        bloom_prefilter(
            words_df.withColumn("term", F.lower("value")),
            disclosing_terms_df,
            ["digest", "term"],
        )
        .join(disclosing_terms_df, ["digest", "term"], "left_semi")
        .withColumn("term", _generalise(F.col("term")))
        .join(
            disclosing_terms_df.withColumn("kind", F.lit(REMOVED)),
            ["digest", "term"],
            "left",
        )
        .fillna({"kind": GENERALISED})
    )
    return matched_df.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("added")
    )
