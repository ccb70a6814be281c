import random
import struct
from array import array
from itertools import product

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cointide.llm.corpus import read_documents
from cointide.llm.jobs import PIECE_MODEL, encoded_documents
from cointide.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from cointide.llm.pieces import decode_pieces, encode_pieces
from cointide.llm.transducer import PieceTransducer
from cointide.llm.vocabularies import VocabularyFile
from cointide.sources.tables import literal_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    *"abcz \n\t▁\x00é漢😀ﬁＡａ①\u3000\u200b",
    "  ",
    "     ",
    "e\u0301",
    "the",
    "ing",
    "<s>",
    "<sep>",
    "----",
    "aaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=14).map(
    "".join
)


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return (
        encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, float)
        else encode_varint(field_number << 3) + encode_varint(value)
    )


def build_model_bytes(
    model_type: int,
    byte_fallback: bool,
    normalization_rule: str | None,
    extra: tuple = (),
) -> bytes:
    """Serialize a SentencePiece model with synthetic pieces and scores. The scores sum exactly, even in float32."""
    rng = random.Random(model_type)
    texts = [
        "▁",
        *(
            prefix + "".join(chars)
            for prefix in ("", "▁")
            for n in (1, 2, 3)
            for chars in product("abc", repeat=n)
        ),
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("<sep>", 0.0, USER_DEFINED),
        *extra,
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -rng.randrange(256, 4096) / 256, NORMAL)
        for text in texts
        if len(text) < 2 or rng.random() < 0.7
    ]
    model_bytes = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    model_bytes += field(2, field(3, model_type) + field(35, int(byte_fallback)))
    if normalization_rule is None:
        return model_bytes + field(3, field(3, 0) + field(4, 0))
    flags = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return (
        model_bytes
        + sentencepiece.SentencePieceNormalizer(
            rule_name=normalization_rule, **flags
        ).serialized_model_proto()
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=VocabularyFile.read(PIECE_MODEL).content
    )


@pytest.fixture(
    scope="module",
    params=[
        None,
        (UNIGRAM, True, "nmt_nfkc"),
        (UNIGRAM, False, None),
        (BPE, False, "nmt_nfkc"),
    ],
    ids=str,
)
def both(request):
    model_bytes = (
        build_model_bytes(*request.param)
        if request.param
        else VocabularyFile.read(PIECE_MODEL).content
    )
    return PieceTransducer(
        PieceModel.parse(model_bytes)
    ), sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


@settings(max_examples=600)
@given(TEXTS)
def test_transducer_encoding_matches_sentencepiece(both, text):
    transducer, library = both
    token_ids = array("i", transducer.encode(text)).tolist()
    assert token_ids == library.encode(text)
    assert transducer.decode(token_ids) == library.decode(token_ids)


@given(st.data())
def test_decoding_arbitrary_token_ids_matches_sentencepiece(both, data):
    transducer, library = both
    token_ids = data.draw(
        st.lists(
            st.integers(0, 3) | st.integers(0, min(library.get_piece_size(), 400) - 1),
            max_size=6,
        )
    )
    assert transducer.decode(token_ids) == library.decode(token_ids)


def test_parse_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        PieceModel.parse(
            build_model_bytes(BPE, False, None, extra=(("a▁b", -1.0, NORMAL),))
        )


def test_job_matches_sentencepiece_without_shuffle(spark, sample_dir, library):
    expected_ids = {
        row.doc_id: library.encode(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    result = encoded_documents(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert_rows(
        result, [(doc_id, ids, len(ids), True) for doc_id, ids in expected_ids.items()]
    )


def test_round_trips_edge_case_rows_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(2, 10_000).replace(" k", "7\n").replace(" ", ""),
        " " * 5000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    encoded = encode_pieces(with_clashing_columns(documents(spark, rows)), PIECE_MODEL)
    result = decode_pieces(encoded, PIECE_MODEL).collect()
    expected = [
        (
            doc_id,
            (text or "").replace("▁", " "),
            library.encode(text or ""),
            "▁" not in (text or ""),
        )
        for doc_id, text in rows
    ]
    assert_rows(
        [(row.doc_id, row.text, row.token_ids, row.round_trip) for row in result],
        expected,
    )
    assert_input_columns_preserved(result, replaced=["n_tokens"])


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(None,), ([None],), ([-1],), ([32_000],), ([],)]
    decoded = decode_pieces(
        literal_table(spark, rows, "token_ids array<int>"), PIECE_MODEL
    )
    assert [row.text for row in decoded.collect()] == [None, None, None, None, ""]


def test_handles_empty_input(spark):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )
