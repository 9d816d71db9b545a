"""Queries that run each corpus operator on its full input table with production settings."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language_id import identify_languages, train_identifier
from tillhouse.llm.mixing import plan_mix, word_count
from tillhouse.llm.nearest_neighbours import nearest_neighbours
from tillhouse.llm.personal_data import RULES as PERSONAL_DATA_RULES
from tillhouse.llm.personal_data import sanitise
from tillhouse.llm.secret_scan import RULES as SECRET_RULES
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.llm.sharding import shard_rows
from tillhouse.llm.spans import format_spans, filter_by_kind
from tillhouse.llm.text_dedup import find_near_duplicates
from tillhouse.llm.tokenization import encode, load_vocabulary

# Weight the sources 3, 1 and 2 in turn, targeting 1.5x the corpus size with at most two copies per document.
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def sharding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build a manifest of 16 shards balanced by row count, with each text's size and checksum after the shuffle."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shard_rows(
        read_table(spark, table_dir, "documents").select("doc_id", "text"), shards=16
    ).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def neighbour_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, table_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def language_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, train_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def html_extraction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract each page's main text and report its length."""
    extracted = extract_main_text(read_table(spark, table_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def text_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, table_dir, "documents"), threshold=0.85
    )


def secret_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return scan_secrets(read_table(spark, table_dir, "documents")).select(
        "doc_id", *_span_report(SECRET_RULES)
    )


def embedding_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate edges and component at a cosine threshold of 0.9."""
    return find_embedding_duplicates(
        read_table(spark, table_dir, "embeddings"), threshold=0.9
    )


def sentencepiece_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token ids decode to the original text."""
    encoded = encode(read_table(spark, table_dir, "documents"), load_vocabulary())
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def source_mixing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's size and target."""
    mix_plan = plan_mix(
        read_table(spark, table_dir, "documents"), size=word_count(), **MIX_CONFIG
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pii_sanitisation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could reveal it."""
    return sanitise(read_table(spark, table_dir, "documents")).select(
        "doc_id", *_span_report(PERSONAL_DATA_RULES)
    )


def _span_report(rules: Collection[str]) -> list[Column]:
    """Build columns for per-rule counts, a checksum of rule spans, and all spans. Matched text is never included."""
    spans = F.col("spans")
    return [
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in rules
        ),
        F.sha2(format_spans(filter_by_kind(spans, *rules)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
