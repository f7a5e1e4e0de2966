"""SentencePiece encoding and decoding, using one Viterbi pass over an Aho-Corasick automaton.

The automaton's output links yield every piece that ends at a position, and each match updates the
best score for that position. This is sufficient for a unigram model. For a BPE model, a piece may
follow another only if no merge would cross their boundary, which yields exactly the model's own
segmentation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetlens.llm.batches import map_batches
from fleetlens.llm.columns import with_struct_fields

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_NO_MERGE_SCORE = -math.inf
_MAX_MEMO_ENTRIES = 750_000
_CHARS_PER_ENTRY = 32

# Words are encoded independently unless the model has a piece that spans a word boundary.
_WORD = re.compile(r" *+(?:[^ \n.,]++(?<=[A-Za-z])|[^ \n]++|\n)?")
_WORD_BOUNDARY = re.compile(r"(?s)[^ ] |[A-Za-z][.,]|.\n|\n.")
_WHOLE_TEXT = re.compile(r"(?s).+")


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary. Pieces use literal spaces; ``surfaces`` maps ids to bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    is_bpe: bool
    prefix: str


def load_model(path: str | None = None) -> SentencePieceModel:
    """Load a local model file, by default from the directory set in ``TOKENIZER_DIR``.

    The model must be lossless: unigram or BPE with byte fallback, no text or whitespace
    normalization, and no user-defined symbols.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(entry.type == entry.USER_DEFINED for entry in proto.pieces)
    ):
        raise ValueError(f"{path} is no lossless unigram or BPE model")
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = [b""] * len(proto.pieces)
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(_SPACE_MARKER, " ")
            ids[piece], scores[piece], surfaces[token_id] = (
                token_id,
                entry.score,
                piece.encode(),
            )
        elif entry.type == entry.BYTE:
            byte_value = int(entry.piece.strip("<>"), 16)
            byte_ids[byte_value], surfaces[token_id] = token_id, bytes([byte_value])
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return SentencePieceModel(
        ids, scores, byte_ids, surfaces, is_bpe, " " * normalizer.add_dummy_prefix
    )


def _merge_history(
    scores: dict[str, float], piece: str
) -> list[tuple[float, str, str]]:
    """Run BPE on a piece and return (next merge score, first symbol, last symbol) for each step."""
    symbols, states = list(piece), []
    while True:
        merge_scores = [
            scores.get(a + b, _NO_MERGE_SCORE) for a, b in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=_NO_MERGE_SCORE)
        states.append((best_score, symbols[0], symbols[-1]))
        if best_score == _NO_MERGE_SCORE:
            return states
        pos = merge_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class _Encoder(dict):
    """An encoder that acts as a bounded, lazily populated cache from words to packed token ids."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._history = cache(partial(_merge_history, model.scores))
        self._alphabet = {piece for piece in model.ids if len(piece) == 1}
        spans_words = any(map(_WORD_BOUNDARY.search, model.ids))
        self._split = (_WHOLE_TEXT if spans_words else _WORD).findall
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._entries = 0
        self._automaton = ahocorasick.Automaton()
        for piece in self._model.ids:
            # The dict caches this piece's transition scores, keyed by the preceding piece.
            self._automaton.add_word(piece, (piece, len(piece), {}))
        self._automaton.make_automaton()

    def encode(self, text: str) -> np.ndarray:
        words = self._split(self._model.prefix + text) if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def __missing__(self, word: str) -> bytes:
        ids = array("i")
        if self._alphabet.issuperset(word):
            ids.extend(self._best_path(word))
        else:
            for is_known, chars in groupby(word, self._alphabet.__contains__):
                segment = "".join(chars)
                fallback_ids = map(self._model.byte_ids.get, segment.encode())
                ids.extend(self._best_path(segment) if is_known else fallback_ids)
        if self._entries >= _MAX_MEMO_ENTRIES:
            self._forget()
        self._entries += 1 + len(word) // _CHARS_PER_ENTRY
        return self.setdefault(word, ids.tobytes())

    def _best_path(self, word: str) -> list[int]:
        # The extra element at index -1 is a sentinel for the start of the word.
        best_scores = [_NO_MERGE_SCORE] * len(word) + [0.0]
        best_pieces = [""] * (len(word) + 1)
        for end, (piece, length, transition_scores) in self._automaton.iter(word):
            prev_piece = best_pieces[end - length]
            try:
                path_score = best_scores[end - length] + transition_scores[prev_piece]
            except KeyError:
                self._entries += 1
                transition_scores[prev_piece] = self._score(prev_piece, piece)
                path_score = best_scores[end - length] + transition_scores[prev_piece]
            if path_score > best_scores[end]:
                best_scores[end], best_pieces[end] = path_score, piece
        ids = self._model.ids
        path = []
        end = len(word) - 1
        while end >= 0:
            path.append(ids[best_pieces[end]])
            end -= len(best_pieces[end])
        return path[::-1]

    def _score(self, before: str, piece: str) -> float:
        is_valid = not self._model.is_bpe or self._stay_apart(before, piece)
        return self._model.scores[piece] if is_valid else _NO_MERGE_SCORE

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no BPE merge crosses the boundary between the two pieces.

        Merges are replayed highest score first, with ties going to the leftmost.
        """
        left_history = self._history(left or right)
        right_history = self._history(right)
        i = 0
        j = 0
        while left:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._model.scores.get(
                last_symbol + first_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > _NO_MERGE_SCORE:
                i += 1
            else:
                break
        return right_history[-1][1] == right


class _Decoder:
    """Decodes batches of token id lists into text."""

    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(
            [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()]
        )
        self._prefix = model.prefix

    def __call__(self, id_lists: pa.ListArray) -> list[str | None]:
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null()), b""
        )
        return [
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self._prefix)
            )
            for data in joined.to_pylist()
        ]


def encode_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize each full ``text``, adding ``token_ids``, ``n_tokens`` and a ``round_trips`` flag.

    The ids match the model's own, except that a literal U+2581 is encoded with byte fallback
    rather than treated as a space, so that every text round-trips. Control tokens are never
    emitted: their names are tokenized as ordinary text.

    Null text produces null ids and empty text an empty array; both have 0 tokens. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output. Other columns
    pass through, including nulls, unless overwritten by an output column of the same name.
    """

    def create_batch_encoder():
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def encode_batch(batch: pa.Array) -> pa.StructArray:
            texts = batch.to_pylist()
            encoded = [None if text is None else encoder.encode(text) for text in texts]
            ids = pa.array(encoded, pa.list_(pa.int32()))
            round_trips = pa.array(
                [a == b for a, b in zip(decoder(ids), texts, strict=True)]
            )
            fields = [
                ids,
                ids.value_lengths().fill_null(0).cast(pa.int64()),
                round_trips,
            ]
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "n_tokens", "round_trips"]
            )

        return encode_batch

    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return with_struct_fields(
        docs, map_batches(make_valid_utf8("text"), create_batch_encoder, schema)
    )


def decode(token_ids: Column, model: SentencePieceModel) -> Column:
    """Decode arrays of token ids into text, returning null for a null array.

    Control tokens are skipped. Null ids, out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD.
    """
    return map_batches(token_ids, lambda: _Decoder(model), "string")
