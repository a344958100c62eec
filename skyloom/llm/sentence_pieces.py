"""Lossless SentencePiece encoding and decoding, without a shuffle."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyloom.llm.piece_model import SPACE_MARKER, PieceModel, build_piece_model
from skyloom.llm.steps import derive_columns

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, by default `DEFAULT_MODEL_FILE` in $TOKENIZER_DIR.

    Unigram scores are log probabilities and are used as is. BPE scores are merge ranks, which are
    converted to log probabilities using Zipf's law. Token ids are unchanged, but segmentation may
    differ from standard BPE. The model must have byte fallback and must not normalise text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    probe = "Ａ  ﬁ "
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(f"{path} normalises text, so decoding could not restore it")
    ids = range(processor.get_piece_size())
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        frequencies = 1 / (1 + np.searchsorted(np.sort(-scores), -scores))
        scores = np.log(frequencies / frequencies.sum())
    control_ids = [
        piece_id
        for piece_id in ids
        if processor.is_control(piece_id) or processor.is_unused(piece_id)
    ]
    return build_piece_model(
        processor.id_to_piece(list(ids)), scores, processor.unk_id(), control_ids
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize the full `text`, adding `token_ids` and `n_tokens` to `keep` (default: all columns).

    With `verify`, the ids are also decoded and `round_trip` flags whether the result matches the
    text. Out-of-vocabulary characters use byte fallback, as does a literal space marker so that it
    is preserved. Empty text has no tokens, and null text gives null in all added columns. Ties
    between segmentations go to the longer final piece. Duplicate rows get identical results, empty
    input gives empty output, and existing columns with the same names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        checks = (
            [pc.equal(model.decode(ids), texts.cast(pa.binary()))] if verify else []
        )
        return [ids, ids.value_lengths().cast(pa.int64()), *checks]

    added_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return derive_columns(docs, "text", encode_batch, added_schema, keep)


def decode_pieces(
    df: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode `token_ids` into `text`, replacing that column if it exists. Null input stays null.

    Control ids are skipped, null and out-of-vocabulary ids decode to " ⁇ ", and byte pieces
    that are not valid UTF-8 become U+FFFD.
    """
    decoded_df = derive_columns(
        df, "token_ids", lambda ids: [model.decode(ids)], "text binary", keep
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
