"""Tests for the predefined corpus queries, using the sample tables and small edge-case datasets."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS, collect_by_id, reference_components, documents
from tests.rows import make_df
from tillhouse.llm import queries


def column(data_dir, table_name, column_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def test_shard_manifest_reports_size_and_checksum(spark, small_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(small_dir, "documents", "text").items()
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.sharding(spark, small_dir), "size", "text_crc32")
        == expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = column(medium_dir, "documents", "lang")
    predictions = collect_by_id(
        queries.language_id(spark, medium_dir).filter("held_out"),
        "lang_pred",
        "rejected",
    )
    assert predictions.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean(
            [
                prediction == (labels[doc_id], False)
                for doc_id, prediction in predictions.items()
            ]
        )
        > 0.98
    )


def test_neighbour_search_recall_is_at_least_90_percent(spark, small_dir):
    vectors = column(small_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    dot_products = np.where(ids[:, None] == ids, -np.inf, points @ points.T)
    expected = {
        (q, n)
        for q, row in zip(ids, dot_products)
        if q % 20 == 0
        for n in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.neighbour_search(spark, small_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_html_extraction_returns_article_blocks(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column(medium_dir, "pages", "html").items()
    }
    assert (
        collect_by_id(queries.html_extraction(spark, medium_dir), "text", key="page_id")
        == expected
    )


@pytest.mark.parametrize("query", [queries.secret_scan, queries.pii_sanitisation])
def test_report_hashes_and_counts_match_spans(spark, medium_dir, query):
    report_df = query(spark, medium_dir)
    kinds = [name[2:] for name in report_df.columns if name.startswith("n_")]
    rows = report_df.collect()
    for row in rows:
        rule_spans = [
            span for span in row.spans.split(",") if span.partition(":")[0] in kinds
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in kinds) == len(rule_spans)
    assert 0 < sum(bool(row.spans) for row in rows) < len(rows) / 10


def test_text_similarity_threshold_is_85_percent_inclusive(spark, tmp_path):
    words = [f"wörd{i}" for i in range(24)]
    full_text = " ".join(words)
    seventeen_shingles = "\t".join(words[:21])
    sixteen_shingles = " ".join(words[4:])
    texts = [
        full_text,
        seventeen_shingles.replace("w", "W"),
        sixteen_shingles,
        full_text.upper(),
        None,
        " ",
        " ",
        "a",
        "A",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(
        queries.text_near_duplicates(spark, str(tmp_path)), "n_shingles", "component_id"
    )
    assert actual == dict(
        enumerate(
            [(20, 0), (17, 0), (16, 2), (20, 3), (0, 4), (0, 5), (0, 6), (1, 7), (1, 7)]
        )
    )


def test_embedding_link_counts_and_components_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((20, 32)).repeat(4, axis=0)
        + rng.standard_normal((80, 32)) / 3
    )
    vectors = [
        *points.tolist(),
        None,
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf")] * 32,
    ]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>", list(enumerate(vectors))
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.9).tolist()
        if a != b
    ]
    expected = {
        vec_id: (sum(a == vec_id for a, _ in edges), root)
        for vec_id, root in reference_components(range(len(vectors)), edges).items()
    }
    result = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert (
        edges
        and collect_by_id(result, "n_links", "component_id", key="vec_id") == expected
    )


def test_source_mixing_redistributes_shortfall_from_small_sources(spark, tmp_path):
    sources = ["Zine", *["archive"] * 13, *[None] * 6]
    rows = [(i, "word\n " * 10, None, source, None) for i, source in enumerate(sources)]
    rows += [(20, None, None, "archive", None), (21, "", None, None, None)]
    make_df(spark, DOCUMENTS, rows).write.parquet(str(tmp_path / "documents.parquet"))
    totals_df = (
        queries.source_mixing(spark, str(tmp_path))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    expected = {"Zine": (10, 20, 20), "archive": (130, 160, 160), None: (60, 120, 120)}
    assert collect_by_id(totals_df, *totals_df.columns[1:], key="source") == expected
