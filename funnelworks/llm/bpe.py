"""Byte-level BPE encoding and decoding of documents. Neither operation requires a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged, make_struct_array
from funnelworks.llm.vocabulary import Vocabulary
from funnelworks.llm.workers import make_arrow_udf


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, adding ``n_tokens``, token ``ids`` and their UTF-8 byte ``offsets``.

    The ids match tiktoken's without special tokens; on a rank tie, the leftmost pair merges first.
    Tokens ``ids[i:j]`` decode to the byte range ``[offsets[i], offsets[j])``.
    Null and empty texts have no tokens, and invalid UTF-8 is encoded as replacement characters.
    Rows are encoded independently and without truncation, regardless of id or length. Existing
    columns with the same names are overwritten. Empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(text: pa.Array) -> pa.Array:
        texts = Ragged.from_text(text)
        ids = broadcast_vocab.value.encode(texts)
        token_lengths = broadcast_vocab.value.tokens.lengths[ids.values]
        offsets = (
            np.cumsum(token_lengths)
            - token_lengths
            - np.repeat(texts.offsets[:-1], ids.lengths)
        )
        return make_struct_array(
            n_tokens=ids.lengths,
            ids=ids.to_list(),
            offsets=ids.holding(offsets.astype(np.int32)).to_list(),
        )

    schema = "n_tokens bigint, ids array<int>, offsets array<int>"
    encoded = make_arrow_udf(docs.sparkSession, encode, schema)(
        F.make_valid_utf8("text")
    )
    return docs.withColumns(
        {name: encoded[name] for name in ("n_tokens", "ids", "offsets")}
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, overwriting any existing column of that name.

    The output is binary because a token slice may end mid-character. A null or empty array decodes
    to empty bytes; a null or out-of-vocabulary id raises an error.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(Ragged.from_list(ids)).to_binary()

    return encoded.withColumn(
        "decoded", make_arrow_udf(encoded.sparkSession, decode, "binary")("ids")
    )


def pack_token_ids(spark: SparkSession, ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32 values, the format used by training shards."""

    def pack(id_lists: pa.Array) -> pa.Array:
        token_ids = Ragged.from_list(id_lists)
        return Ragged(
            token_ids.values.astype("<u4").view(np.uint8), 4 * token_ids.offsets
        ).to_binary()

    return make_arrow_udf(spark, pack, "binary")(ids)
