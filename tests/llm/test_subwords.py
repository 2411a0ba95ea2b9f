"""Test the subword transducers against SentencePiece, using a real model and synthetic ones."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    read_stored_rows,
)
from waymark.llm import memo, queries
from waymark.llm.subwords import (
    MODEL_FILE,
    compile_model,
    decode_documents,
    encode_documents,
)
from waymark.llm.vocabularies import read_vocabulary

PIECE_TYPE = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def model():
    return compile_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, MODEL_FILE))


def encode(model, texts):
    return model.encoder()(pa.array(texts, pa.large_string()))


def generate_random_texts(rng, fragments, count=400):
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def build_random_model(rng, model_type, byte_fallback, alphabet):
    """Build a model proto with random pieces and random scores, including many ties."""
    proto = ModelProto(
        trainer_spec={"model_type": model_type, "byte_fallback": byte_fallback}
    )
    proto.pieces.add(piece="<unk>", type=PIECE_TYPE.UNKNOWN)
    proto.pieces.add(piece="<s>", type=PIECE_TYPE.CONTROL)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=PIECE_TYPE.BYTE)
    multichar_pieces = {
        rng.choice("▁a") + "".join(rng.choices(alphabet, k=rng.randint(1, 3)))
        for _ in range(60)
    }
    for piece in sorted({*"▁abé", "bb", "ba", "éb"} | multichar_pieces):
        proto.pieces.add(piece=piece, score=-rng.randint(1, 12))
    return proto


def test_real_model_ids_match_sentencepiece(model, library, monkeypatch):
    monkeypatch.setattr(memo, "MEMO_BYTES", 0)
    fragments = [
        *"aeinrst  \n\t▁=-.0",
        "   ",
        "the",
        "ing",
        "ﬁ",
        "①",
        "😀",
        "漢",
        "字",
        "я",
        "<s>",
        "<0x41>",
    ]
    texts = (
        generate_random_texts(random.Random(1), fragments)
        + EDGE_CASE_TEXTS[1:]
        + [" " * n + "a" for n in range(70)]
    )
    ids = encode(model, texts)
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("alphabet", ["abé", "abé▁"])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_synthetic_model_ids_match_sentencepiece(
    tmp_path, model_type, byte_fallback, alphabet
):
    rng = random.Random(2)
    path = tmp_path / "made_up.model"
    path.write_bytes(
        build_random_model(rng, model_type, byte_fallback, alphabet).SerializeToString()
    )
    compiled = compile_model(path)
    reference = SentencePieceProcessor(model_file=str(path))
    texts = generate_random_texts(rng, "aaabbbéé  z😀")
    ids = encode(compiled, texts)
    assert ids.to_pylist() == reference.encode(texts)
    assert compiled.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_normalisation_rules_match_sentencepiece(tmp_path):
    rng = random.Random(3)
    proto = build_random_model(rng, TrainerSpec.UNIGRAM, True, "abé")
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        rules
    ).normalizer_spec.precompiled_charsmap
    path = tmp_path / "nfkc.model"
    path.write_bytes(proto.SerializeToString())
    texts = generate_random_texts(rng, "abe \t\nﬁ①ｱﾞｶ\u0301\u0323\u3000\u200b\x01㈱한")
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode(compile_model(path), texts).to_pylist() == expected


def test_rejects_model_with_user_defined_pieces(tmp_path):
    proto = build_random_model(random.Random(4), TrainerSpec.BPE, True, "ab")
    proto.pieces.add(piece="<sep>", type=PIECE_TYPE.USER_DEFINED)
    (tmp_path / "m").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="ordinary"):
        compile_model(tmp_path / "m")


def test_decode_handles_null_control_and_invalid_ids(model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids = pa.array(
        [
            None,
            [],
            [1, word_id, word_id, 2],
            [word_id, invalid_byte_id],
            [word_id, None, -5, 10**6],
        ],
        pa.list_(pa.int32()),
    )
    assert model.decode(ids).to_pylist() == [
        "",
        "",
        "word word",
        "word\ufffd",
        "word" + " ⁇ " * 3,
    ]


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], "a long text " * 200_000]
    docs = create_documents_df(spark, texts, [None, 1] * 7).withColumns(
        {"ids": lit(0), "decoded": lit(0)}
    )
    rows = collect_sorted_by_id(decode_documents(encode_documents(docs, model), model))
    assert len(rows) == 14 and all(
        row["decoded"] == (row["text"] or "") for row in rows
    )
    assert encode_documents(docs.limit(0), model).isEmpty()


def test_generated_document_encodings_match_sentencepiece(spark, sample_dir, library):
    rows = collect_sorted_by_id(queries.subword_encodings(spark, sample_dir))
    texts = [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    assert [row["ids"] for row in rows] == library.encode(texts)
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)
