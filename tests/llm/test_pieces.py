"""Test token IDs against the SentencePiece library and check lossless round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetlens.llm import jobs, pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import distinct_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)


@pytest.fixture
def altered(model_path, tmp_path):
    """Return a function that applies ``mutate`` to a model copy, saves it and returns its path."""

    def write_modified_model(mutate):
        proto = ModelProto.FromString(Path(model_path).read_bytes())
        mutate(proto)
        (tmp_path / "altered.model").write_bytes(proto.SerializeToString())
        return str(tmp_path / "altered.model")

    return write_modified_model


def generate_random_texts(model):
    rng = random.Random(2)
    vocabulary = list(model.ids)[:6000]
    extras = [
        " ",
        "   ",
        "\n",
        "\t",
        ".",
        ",",
        "aaaa",
        "====",
        "🦊",
        "\x00",
        "<s>",
        "<0x41>",
    ] * 80
    return [
        "".join(rng.choices(vocabulary + extras, k=rng.randrange(40)))
        for _ in range(600)
    ]


def test_bpe_token_ids_match_sentencepiece(documents, model_path):
    model = pieces.load_model(model_path)
    texts = (
        EDGE_CASE_TEXTS[1:]
        + generate_random_texts(model)
        + [" " * n + "a" for n in range(40)]
    )
    rows = collect_by_doc_id(pieces.encode_documents(documents(texts), model))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(model_path).encode(
        texts
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_unigram_segmentation_score_matches_sentencepiece(documents, altered):
    def convert_to_unigram(proto):
        rng, proto.trainer_spec.model_type = random.Random(3), TrainerSpec.UNIGRAM
        proto.pieces[20_000].piece = "e▁t"
        for entry in proto.pieces:
            entry.score = -rng.randrange(16, 256) / 16

    path = altered(convert_to_unigram)
    model = pieces.load_model(path)
    processor = SentencePieceProcessor(path)
    texts = [*generate_random_texts(model), "the tree that we tend"]
    for text, row in zip(
        texts, collect_by_doc_id(pieces.encode_documents(documents(texts), model))
    ):
        assert row.round_trips
        assert sum(map(processor.get_score, row.token_ids)) == sum(
            map(processor.get_score, processor.encode(text))
        )


def test_encode_decode_round_trip(documents):
    model = pieces.load_model()
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁", "  indented", "</s>"]
    encoded = pieces.encode_documents(documents(texts), model)
    rows = collect_by_doc_id(
        encoded.withColumn("decoded", pieces.decode(encoded["token_ids"], model))
    )
    assert [row.decoded for row in rows] == texts
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]


def test_decode_skips_control_tokens_and_replaces_invalid_ids(evaluate):
    model = pieces.load_model()
    word_id = model.ids[" word"]
    lead_byte_id = model.byte_ids[0xC3]
    id_lists = [[1, word_id, 2], [word_id, None, -1, 10**6], [lead_byte_id]]
    decoded = evaluate(lambda ids: pieces.decode(ids, model), id_lists, "array<int>")
    assert decoded == ["word", "word���", "�"]


def test_full_cache_does_not_affect_token_ids(documents, model_path, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_MEMO_ENTRIES", 3000)
    model = pieces.load_model(model_path)
    texts = generate_random_texts(model)[:200]
    rows = collect_by_doc_id(pieces.encode_documents(documents(texts), model))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(model_path).encode(
        texts
    )


def test_rejects_lossy_model(altered):
    path = altered(
        lambda proto: setattr(proto.normalizer_spec, "remove_extra_whitespaces", True)
    )
    with pytest.raises(ValueError, match="lossless"):
        pieces.load_model(path)


def test_job_encodes_all_sample_documents(spark, sample_dir, model_path):
    processor = SentencePieceProcessor(model_path)
    docs = distinct_rows(sample_dir, "documents")
    expected = {doc.doc_id: processor.encode(doc.text) for doc in docs}
    rows = jobs.piece_encoding(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
