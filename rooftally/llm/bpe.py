"""BPE encoding of documents to token ids, and decoding back to text, without a shuffle."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, sha2, size, struct

from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.corpus import text_string, with_struct_fields
from rooftally.llm.transducers import Decoder, Encoder
from rooftally.llm.vocabulary import Vocabulary

# Text and ids are processed in chunks of this length, so working memory does not grow with document size.
_CHUNK_SIZE = 2**15


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, matching the tokenizers library's output without added special tokens, truncation or padding.

    A special token that appears literally in the text is encoded as its id. Null or empty text produces no ids.
    """
    encode_udf = batch_udf(partial(_encode_text, Encoder(vocabulary)), "array<int>")
    return docs.withColumn("token_ids", encode_udf(text_string()))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens. See `Decoder` for `readable`.

    Null or unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    decode_udf = batch_udf(
        partial(_decode_ids, Decoder(vocabulary, readable)), "string"
    )
    return encoded.withColumn("decoded", decode_udf(coalesce("token_ids", array())))


def round_trip(vocabulary: Vocabulary) -> Column:
    """Encode and decode `text`, returning a struct of `token_ids`, `packed` (little-endian 32-bit ids) and `decoded`.

    Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(text: str) -> Row:
        ids = _encode_text(encoder, text)
        return {
            "token_ids": ids,
            "packed": ids.astype("<u4").tobytes(),
            "decoded": _decode_ids(decoder, ids),
        }

    return batch_udf(
        encode_and_decode,
        "struct<token_ids: array<int>, packed: binary, decoded: string>",
    )(text_string())


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also add `n_tokens`, `ids_sha256` (over little-endian 32-bit ids) and `decoded_sha256`."""
    round_trip_col = round_trip(vocabulary)
    results = struct(
        round_trip_col["token_ids"].alias("token_ids"),
        size(round_trip_col["token_ids"]).cast("bigint").alias("n_tokens"),
        sha2(round_trip_col["packed"], 256).alias("ids_sha256"),
        sha2(round_trip_col["decoded"], 256).alias("decoded_sha256"),
    )
    return with_struct_fields(docs, results)


def _encode_text(encoder: Encoder, text: str) -> np.ndarray:
    starts = range(0, len(text), _CHUNK_SIZE)
    encoded_chunks = (
        encoder.feed(text[start : start + _CHUNK_SIZE], final=start == starts[-1])
        for start in starts
    )
    return np.frombuffer(b"".join(encoded_chunks), np.int32)


def _decode_ids(decoder: Decoder, ids: np.ndarray) -> str:
    starts = range(0, len(ids), _CHUNK_SIZE)
    return "".join(
        decoder.feed(
            ids[start : start + _CHUNK_SIZE].tolist(), final=start == starts[-1]
        )
        for start in starts
    )
