import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, make_df
from tillhouse.llm.tokenization import DEFAULT_MODEL, decode, encode, load_vocabulary


@pytest.fixture
def model():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def loaded(model, tmp_path):
    path = tmp_path / "pieces.model"
    path.write_bytes(model.SerializeToString())
    return load_vocabulary(str(path)), SentencePieceProcessor(model_file=str(path))


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_encode_matches_sentencepiece(spark, model, tmp_path, kind):
    rng = random.Random(0)
    if kind == "UNIGRAM":
        # Reuse the pieces, with synthetic scores that sum without floating-point error.
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randint(64, 960) / 64
    vocabulary, processor = loaded(model, tmp_path)
    fragments = [
        *vocabulary.ids,
        *[" ", "   ", "\n", "\t", "\0", "🦩", "ｆ", "<s>", "<0x41>", "aaa", "=="] * 500,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1000)]
    texts += (
        [generate_text(300, 0, language) for language in SYLLABLES]
        + [" " * n + "x" for n in range(40)]
        + ["a▁b"]
    )
    actual = collect_by_id(
        encode(documents(spark, texts), vocabulary), "ids", "n_tokens", "round_trip"
    )
    expected = [
        (ids, len(ids), "▁" not in text)
        for text, ids in zip(texts, processor.encode(texts))
    ]
    assert [actual[n] for n in range(len(texts))] == expected


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, tmp_path):
    vocabulary, processor = loaded(model, tmp_path)
    word_id = vocabulary.ids[" the"]
    space_byte_id = vocabulary.byte_ids[32]
    invalid_byte_id = vocabulary.byte_ids[0xFF]
    sequences = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_byte_id, word_id],
        [invalid_byte_id, word_id],
        [1],
    ]
    df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, 99_999])],
    )
    expected = {-1: "", -2: processor.decode([0, 0])} | {
        n: processor.decode(ids) for n, ids in enumerate(sequences)
    }
    assert collect_by_id(decode(df, vocabulary), "decoded") == expected


def test_edge_case_documents_round_trip(spark):
    vocabulary = load_vocabulary()
    texts = [None, "", " ", generate_text(300_000, 0), "ab" * 50_000]
    docs = documents(spark, texts)
    result = decode(
        encode(with_clashing_columns(docs.union(docs), "ids", "decoded"), vocabulary),
        vocabulary,
    )
    assert row_multiset(
        result.select("decoded", "round_trip", "result")
    ) == row_multiset([(t or "", True, "mine") for t in texts] * 2)
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_rejects_model_that_normalizes_input(model, tmp_path):
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalizes"):
        loaded(model, tmp_path)
