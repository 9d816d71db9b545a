"""SentencePiece encoding and decoding of a corpus, in one pass without a shuffle."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.pieces import WORD_MARK, PrefixViterbi, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Use larger chunks than usual, because words in a larger batch share longer prefixes.
_CHUNK_BYTES = 1 << 21

# A task clears its cache of words and their token ids once it exceeds this size.
_WORD_CACHE_BYTES = 20_000_000


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a unigram or BPE model file, defaulting to :data:`DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    Executors do not need the file. Models that normalize their input, lack byte fallback, have
    user-defined symbols or have pieces spanning word boundaries are rejected.
    """
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize a text column with SentencePiece, adding ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false only for text that
    contains the word boundary marker U+2581, which decodes to a space.

    Null or empty text yields no ids. Texts and words are never truncated, and strings such as ``<s>``
    are treated as plain text. Duplicate rows get the same ids, and empty input yields empty output.
    Existing columns with the same names as the output columns are replaced.
    """
    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(
        docs,
        text_or_empty(text_column),
        _Codec(vocabulary).encode_checked,
        schema,
        _CHUNK_BYTES,
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """
    ids = F.coalesce(F.col(ids_column), F.array()).cast("array<long>")
    codec = _Codec(vocabulary)
    return with_computed_columns(
        docs, ids, lambda chunk: [codec.decode(chunk)], "decoded string"
    )


class _Codec:
    """Per-task encoder and decoder. Only distinct words missing from the cache are tokenized in Python."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._viterbi: PrefixViterbi | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_checked(self, texts: pa.Array) -> list[pa.Array]:
        words, first_word_indices = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        word_ids = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = pa.ListArray.from_arrays(
            word_ids.offsets.take(first_word_indices), word_ids.values
        )
        return [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(self.decode(ids), texts),
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = self._vocabulary.unknown_id
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unknown_id
        )
        surfaces = self._surfaces.take(flat_ids)
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()

        # Strip a leading space only if it comes from a word boundary marker, not a byte or unknown piece.
        non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
        first_ids = np.append(flat_ids[non_empty], unknown_id)[
            np.searchsorted(non_empty, offsets[:-1])
        ]
        strip_mask = self._vocabulary.marks_first_word & ~np.isin(
            first_ids, [unknown_id, *self._vocabulary.byte_ids]
        )
        stripped = (
            text.removeprefix(b" ") if should_strip else text
            for text, should_strip in zip(texts, strip_mask)
        )
        return pa.array(
            map(partial(bytes.decode, errors="replace"), stripped), pa.string()
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading boundary markers, and the index of each text's first word."""
        prefix = " " if self._vocabulary.marks_first_word else ""
        prefixed = [
            (prefix + text.replace(WORD_MARK, " ")).encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = b"".join(prefixed)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, text_offsets)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        if (
            self._viterbi is None
            or self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES
        ):
            self._viterbi, self._words, self._ids = (
                PrefixViterbi(self._vocabulary),
                self._words[:0],
                self._ids[:0],
            )
        hit_mask = pc.is_in(self._words, words)
        new_words = words.filter(
            pc.invert(pc.is_in(words, self._words.filter(hit_mask)))
        ).sort()
        new_ids = self._viterbi.encode(new_words.to_numpy(False))

        indices = pc.index_in(
            words, pa.concat_arrays([self._words.filter(hit_mask), new_words])
        )
        word_ids = pa.concat_arrays([self._ids.filter(hit_mask), new_ids]).take(indices)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return word_ids


def _parse_vocabulary(serialized: bytes) -> Vocabulary:
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    ids, scores, surfaces, byte_ids = {}, {}, [], {}
    for piece_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(WORD_MARK, " ")
        if entry.type == types.NORMAL:
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == types.BYTE:
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1]] = piece_id
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
            )

    unsupported = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "normalizes its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has no byte fallback": len(byte_ids) < 256,
        "has user-defined or unused pieces": any(
            p.type in (types.USER_DEFINED, types.UNUSED) for p in model.pieces
        ),
        "has pieces across words": trainer.treat_whitespace_as_suffix
        or any(" " in p.lstrip(" ") for p in ids),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"This SentencePiece model {' and '.join(reasons)}")
    return Vocabulary(
        ids=ids,
        scores=scores,
        surfaces=surfaces,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        unknown_id=trainer.unk_id,
        is_bpe=trainer.model_type == trainer.BPE,
        marks_first_word=normalizer.add_dummy_prefix,
    )
