import os
from array import array
from hashlib import sha256
from itertools import batched
from random import Random
from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rooftally.llm import bpe
from rooftally.llm.transducers import Decoder, Encoder
from rooftally.llm.vocabulary import Vocabulary, byte_alphabet
from tests.llm.texts import row_multiset, generate_text, table, with_conflicting_columns

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY = Vocabulary.load(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)
READER = Decoder(VOCABULARY, readable=True)

EDGE_CASE_FRAGMENTS = [
    *"' s t r e l ll 're 'LL a é É Σ ς İ ß 7 ½ ! . < | > 日 😀 \0 ᄒ ᅡ ᆫ".split(),
    *"\u0301\u0323\u0338\u200b \n\xa0\x1c\x85\u2003",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "</w>",
        "international",
        "!!!!!!",
    ),
]


def encode_with_library(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return array(
        "i", b"".join([*encoded_chunks, encoder.feed("", final=True)])
    ).tolist()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 40),
)
def test_chunked_encode_and_decode_match_reference_tokenizer(text, chunk_size):
    ids = encode_in_chunks(ENCODER, text, chunk_size)
    assert ids == encode_with_library(text)
    decoded = "".join(
        DECODER.feed(chunk) for chunk in batched(ids, chunk_size)
    ) + DECODER.feed([], final=True)
    assert decoded == LIBRARY.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "alphabet", ["a", "ha", "etaoinshr", "!?.'", "😂😭❤", "कमलनयर"]
)
def test_long_word_is_encoded_in_constant_memory(alphabet):
    word = "".join(Random(1).choices(alphabet, k=20_000))
    encoded_chunks, buffer_sizes = zip(
        *(
            (ENCODER.feed(word[start : start + 50]), ENCODER.held)
            for start in range(0, len(word), 50)
        )
    )
    assert array(
        "i", b"".join(encoded_chunks) + ENCODER.feed("", final=True)
    ).tolist() == encode_with_library(word)
    assert max(buffer_sizes) < 4 * VOCABULARY.lookahead()


def test_lookahead_covers_merge_chain_affected_by_last_byte():
    merges = [[left, right] for left, right in ("ef", "de", "cd", "bc", "ab")]
    tokens = [
        *byte_alphabet(),
        *(f"{character}</w>" for character in byte_alphabet()),
        *map("".join, merges),
    ]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    vocab = Vocabulary.build(token_to_id, merges, "</w>", {})
    assert [
        vocab.names[vocab.tokens(content, ends_word=False)[0]]
        for content in (b"abcde", b"abcdef")
    ] == ["a", "ab"]
    assert vocab.lookahead() == 5
    word = "".join(Random(2).choices(["abcde", "abcdef", "f", "cd"], k=2000))
    assert encode_in_chunks(Encoder(vocab), word, 7) == vocab.tokens(
        word.encode(), ends_word=True
    )
    with pytest.raises(ValueError):
        Vocabulary.build(token_to_id, [["ab", "c"], *merges], "</w>", {})


def test_readable_decoding_buffers_incomplete_characters():
    ids = encode_with_library("Grüße  aus 鬱陵島")
    decoded_chunks = [READER.feed([token_id]) for token_id in ids]
    assert (
        "" in decoded_chunks
        and "".join(decoded_chunks) + READER.feed([], final=True) == "grüße aus 鬱陵島"
    )
    assert READER.feed(ids[:-1], final=True).endswith("\ufffd")


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encode_with_digests_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "".join(EDGE_CASE_FRAGMENTS))] * 2,
        (None, generate_text(Random(3), 60_000)),
    ]
    encoded_df = bpe.encode_with_digests(
        with_conflicting_columns(table(spark, rows)), VOCABULARY
    )
    actual = row_multiset(
        encoded_df, "text", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual.total() == len(rows)
    for text, *result in actual:
        ids = encode_with_library(text or "")
        payloads = (
            pack(f"<{len(ids)}I", *ids),
            LIBRARY.decode(ids, skip_special_tokens=False).encode(),
        )
        assert result == [
            tuple(ids),
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        ]
    assert not row_multiset(
        bpe.encode_with_digests(table(spark, []), VOCABULARY), "ids_sha256"
    )


def test_round_trip_uses_single_udf_and_matches_encode_then_decode(spark, capsys):
    docs_df = table(
        spark,
        [
            (1, None),
            (2, "".join(EDGE_CASE_FRAGMENTS)),
            (3, generate_text(Random(4), 20_000)),
        ],
    )
    expected_df = bpe.decode(bpe.encode(docs_df, VOCABULARY), VOCABULARY)
    actual_df = docs_df.select(bpe.round_trip(VOCABULARY).alias("trip")).select(
        "trip.*"
    )
    assert row_multiset(actual_df, "token_ids", "decoded") == row_multiset(
        expected_df, "token_ids", "decoded"
    )
    bpe.encode_with_digests(docs_df, VOCABULARY).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == plan.count("apply(") == 1


def test_decode_skips_null_and_out_of_range_ids(spark):
    hello_id, world_id = encode_with_library("hello world")
    df = table(
        spark,
        [(1, None), (2, []), (3, [hello_id, None, -1, 10**6, world_id])],
        "doc_id int, token_ids array<int>",
    )
    decoded_df = bpe.decode(df, VOCABULARY, readable=True)
    assert dict(decoded_df.select("doc_id", "decoded").collect()) == {
        1: "",
        2: "",
        3: "hello world",
    }
