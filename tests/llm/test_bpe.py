import hashlib
import struct

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm import vocabulary as vocabulary_module
from funnelworks.llm.arrays import Ragged
from funnelworks.llm.bpe import decode_documents, encode_documents
from funnelworks.llm.pretokenizer import find_piece_starts
from funnelworks.llm.queries import token_digests
from funnelworks.llm.tables import scan_corpus
from funnelworks.llm.vocabulary import Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SPLIT_PATTERN,
    make_text_batch,
    collect,
    make_documents,
    generate_text,
)

TRICKY_TEXT = st.text(
    "''''   \n\t\u00a0\u2003\x1c\x85strevmldSé日7²٣.!🙂\u0301", max_size=30
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, max_size=5))
def test_pretokenizer_matches_split_pattern(texts):
    batch = make_text_batch(texts)
    pieces = (
        Ragged(batch.values, np.append(find_piece_starts(batch), len(batch.values)))
        .to_binary()
        .to_pylist()
    )
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(TRICKY_TEXT, st.text(), st.text("ab", min_size=40, max_size=120)),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, encoding, texts):
    ids = vocabulary.encode(make_text_batch(texts))
    assert ids.to_list().to_pylist() == list(map(encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_character_classification_matches_tiktoken(vocabulary, encoding):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert vocabulary.encode(
        make_text_batch([text])
    ).values.tolist() == encoding.encode_ordinary(text)


def test_full_cache_does_not_change_token_ids(encoding, monkeypatch):
    monkeypatch.setattr(vocabulary_module, "CACHED_PIECES", 10)
    small_cache_vocab = Vocabulary.load()
    for text in (generate_text(1, 200), generate_text(1, 300)):
        assert small_cache_vocab.encode(
            make_text_batch([text])
        ).values.tolist() == encoding.encode_ordinary(text)
    assert len(small_cache_vocab._cache) == len(small_cache_vocab.tokens) + 10


def test_rejects_invalid_vocabulary_and_token_ids(vocabulary):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary([b"a", b"b", b"ab"])
    with pytest.raises(ValueError, match="token ids"):
        vocabulary.decode(Ragged.from_lengths(np.array([-1]), np.array([1])))


def test_edge_case_rows_round_trip_with_correct_offsets(spark, vocabulary, encoding):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, "<|endoftext|>")], "ids", "decoded"
    )
    result = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    rows = collect(result, "text", "n_tokens", "ids", "offsets", "decoded")
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for text, n_tokens, ids, offsets, decoded in rows:
        assert (ids, n_tokens, decoded) == (
            encoding.encode_ordinary(text or ""),
            len(ids),
            (text or "").encode(),
        )
        token_bytes = [
            decoded[start:stop]
            for start, stop in zip(offsets, [*offsets[1:], len(decoded)])
        ]
        assert token_bytes == encoding.decode_tokens_bytes(ids)


def test_invalid_bytes_become_replacement_characters(spark, vocabulary, encoding):
    # Deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61F0') AS text")
    assert encode_documents(docs, vocabulary).first().ids == encoding.encode_ordinary(
        "a\ufffd"
    )


def test_empty_table(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_token_digests_match_tiktoken(spark, sample_dir, encoding):
    expected = []
    for row in scan_corpus(spark, sample_dir, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(token_digests(spark, sample_dir).collect(), expected)
