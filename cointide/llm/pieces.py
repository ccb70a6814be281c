"""SentencePiece encoding and decoding of documents using the transducers in ``cointide.llm.transducer``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from cointide.llm.batches import to_list_array, cache_per_worker, make_text_udf
from cointide.llm.corpus import with_struct_fields
from cointide.llm.piece_model import PieceModel
from cointide.llm.transducer import PieceTransducer
from cointide.llm.vocabularies import VocabularyFile


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise ``text`` and add ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    Token ids match the SentencePiece library, without BOS and EOS tokens. ``round_trip`` is true if decoding reproduces
    the text, which fails only if the model normalises it, a character is out of vocabulary, or the text contains the
    whitespace marker U+2581. Null text is treated as empty and has no tokens. Texts are never truncated, and merge ties
    are resolved leftmost first. Only ``text`` is read; existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    get_transducer = _broadcast_transducer(docs.sparkSession, model_path)

    def encode(raw_texts: list[bytes]) -> list:
        transducer = get_transducer()
        texts = [raw_text.decode(errors="replace") for raw_text in raw_texts]
        tokens = [np.frombuffer(transducer.encode(text), np.int32) for text in texts]
        counts = [len(ids) for ids in tokens]
        round_trips = [
            transducer.decode(ids.tolist()) == text for ids, text in zip(tokens, texts)
        ]
        return [to_list_array(np.concatenate(tokens), counts), counts, round_trips]

    return with_struct_fields(
        docs,
        make_text_udf(
            encode, "token_ids array<int>, n_tokens long, round_trip boolean"
        )("text"),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null arrays and arrays with null or out-of-range ids decode to null."""
    get_transducer = _broadcast_transducer(encoded.sparkSession, model_path)

    def decode_row(ids: pa.ListScalar) -> str | None:
        transducer, tokens = get_transducer(), ids.as_py()
        if (
            tokens is None
            or None in tokens
            or not all(0 <= token < len(transducer.surfaces) for token in tokens)
        ):
            return None
        return transducer.decode(tokens)

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, rows), pa.string())

    return with_struct_fields(encoded, struct(decode("token_ids").alias("text")))


def _broadcast_transducer(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceTransducer]:
    """Broadcast the model and return a getter for its transducer, cached per worker.

    The model is also parsed on the driver so that an unsupported model fails before any task starts.
    """
    vocabulary = VocabularyFile.read(model_path)
    if vocabulary.library != "sentencepiece":
        raise ValueError(f"{model_path} is not a SentencePiece model.")
    PieceModel.parse(vocabulary.content)
    return cache_per_worker(
        spark,
        vocabulary.content,
        lambda content: PieceTransducer(PieceModel.parse(content)),
    )
