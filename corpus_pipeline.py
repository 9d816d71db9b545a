"""Corpus preprocessing pipeline: language filtering, deduplication, secret redaction, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages
except the last return only :data:`DOCUMENT_COLUMNS`. Every stage returns an empty DataFrame for empty
input and processes texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.language_id import identify_languages, train_identifier
from tillhouse.llm.mixing import apply_mix, plan_mix, word_count
from tillhouse.llm.queries import MIX_CONFIG, read_table
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.llm.text_dedup import deduplicate
from tillhouse.llm.tokenization import encode, load_vocabulary
from tillhouse.session import start_session
from tillhouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or match no labelled language. Null labels are allowed."""
    return (
        identify_languages(docs, train_identifier(docs))
        .filter("NOT rejected")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts with no words never match other texts."""
    return deduplicate(docs.select(*DOCUMENT_COLUMNS), threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return (
        scan_secrets(docs)
        .withColumns({"text": F.col("redacted"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their ID."""
    return apply_mix(plan_mix(docs, size=word_count(), **MIX_CONFIG)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token IDs. Null or empty text produces no tokens."""
    return encode(docs, load_vocabulary()).select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result so it survives executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into token ids."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
