import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from skyloom.llm.trie import build_trie
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x18\x01\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


def test_trie_finds_all_key_occurrences():
    rng = random.Random(1)
    keys = {bytes(rng.choices(b"\0ab\xfe", k=rng.randint(1, 5))) for _ in range(300)}
    values = {key: index for index, key in enumerate(keys)}
    data = bytes(rng.choices(b"\0abc\xfe", k=2000)) + b"\xff"
    matches = zip(*build_trie(values).prefixes(np.frombuffer(data, np.uint8)))
    spans = [(i, i + n) for i in range(len(data)) for n in range(1, 6)]
    assert sorted(matches) == [
        (i, j, values[data[i:j]]) for i, j in spans if data[i:j] in values
    ]


@pytest.mark.parametrize(
    "inner", ["abé山", "abé山▁"], ids=["within words", "across words"]
)
def test_token_ids_match_sentencepiece_library(tmp_path, inner):
    rng = random.Random(2)
    pieces = {
        rng.choice("▁ab") + "".join(rng.choices(inner, k=rng.randint(0, 3)))
        for _ in range(150)
    }
    # Multiples of 0.5 sum exactly, so ties occur and are identical in both implementations.
    scores = {piece: -rng.randint(1, 9) / 2 for piece in sorted(pieces | {"▁▁"})}
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    texts = [
        "".join(rng.choices("aaabbé山  \n𝄞", k=rng.randrange(60))) for _ in range(1000)
    ]
    reference_model = SentencePieceProcessor(model_file=f"{tmp_path}/unigram.model")
    piece_model = load_piece_model(f"{tmp_path}/unigram.model")
    assert piece_model.encode(pa.array(texts)).to_pylist() == reference_model.encode(
        texts
    )


@given(st.lists(st.none() | st.text() | st.text(" ▁a<s>\n"), min_size=1, max_size=5))
@settings(database=None, deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    token_ids = model.encode(pa.array(texts, pa.string()))
    assert model.decode(token_ids).cast(pa.string()).to_pylist() == texts


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "  The end▁ "), (3, "twice"), (3, "twice")]
    rows += [(4, generate_text(random.Random(3), 300_000)), (5, "a" * 20_000)]
    docs_df = add_conflicting_columns(documents(spark, rows), "token_ids", "other")
    encoded_df = encode_pieces(
        docs_df, model, verify=True, keep=["doc_id", "other", "token_ids"]
    )
    assert_same_rows(
        decode_pieces(encoded_df, model).selectExpr(
            "doc_id", "text", "round_trip", "n_tokens > 0"
        ),
        [
            (1, None, None, None),
            *((doc_id, text, True, text != "") for doc_id, text in rows[1:]),
        ],
    )
    assert encode_pieces(documents(spark, []), model).count() == 0


def test_decodes_control_and_invalid_token_ids(spark, model):
    word_ids = model.encode(pa.array(["the"]))[0].as_py()
    lead_byte_id = int(model.byte_ids[0xC3])
    rows = [([1, *word_ids, 2],), ([*word_ids, None, 10**6],), ([lead_byte_id],)]
    decoded_df = decode_pieces(
        make_df(spark, "token_ids array<int>", rows), model, keep=[]
    )
    assert_same_rows(decoded_df, [("the",), ("the ⁇  ⁇ ",), ("�",)])
