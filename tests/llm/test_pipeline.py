import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, make_df, values
from tillhouse.llm.tokenization import decode, load_vocabulary


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [generate_text(100, seed) for seed in range(40)]
    unknown_lang_text = "quick brown foxes jump over wizards " * 9
    mail_body = generate_text(900, 99)
    # The password is a dummy test value.
    mail_rows = [
        (41, unknown_lang_text),
        (42, None),
        (43, f"{mail_body} password=hunter2hunter2"),
    ]
    unlabelled_df = make_df(
        spark, DOCUMENTS, [(*row, None, "mail", None) for row in mail_rows]
    )
    documents(spark, [*clean_texts, f"{clean_texts[0]} kalo"]).union(
        unlabelled_df
    ).write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_by_id(decode(result, load_vocabulary()), "decoded") == dict(
        enumerate(clean_texts)
    ) | {43: f"{mail_body} [SECRET]"}
    sources = values(result, "source")
    assert (sources.count("mail"), sources.count("web")) == (2, 55)


def test_drops_rows_with_shared_id_only_if_near_duplicates(spark):
    a, b, c, d, e = (generate_text(100, seed) for seed in range(5))
    originals = [(1, a), (2, b), (4, c), (4, d), (5, e), (None, a)]
    duplicates = [
        (2, f"{a} kalo"),
        (3, f"{b} kalo"),
        (4, c),
        (6, d),
        (7, e),
        (7, f"{e} kalo"),
    ]
    docs = make_df(
        spark, DOCUMENTS, [(*row, "aa", "web", 0) for row in originals + duplicates]
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        originals
    )


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES), [4, 5, 6, 9, 6]))
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, kept):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    duplicate_row = (3, "kalo mi", "aa", "web", 7)
    rows = [
        (None,) * 5,
        (1, "", "aa", None, 0),
        (2, generate_text(100_000, 0), "aa", None, None),
        duplicate_row,
        duplicate_row,
    ]
    docs = make_df(spark, DOCUMENTS, [*rows, (None, "tanu se", None, "web", 7)])
    result = stage_fn(
        spark,
        with_clashing_columns(docs, "rejected", "id", "spans", "size", "copies", "ids"),
        "unused",
    )
    assert result.count() == kept
    assert result.dtypes == docs.dtypes or stage == "sentencepiece"
    assert stage_fn(spark, docs.limit(0), "unused").collect() == []
