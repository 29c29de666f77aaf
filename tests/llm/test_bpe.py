import base64
import hashlib
import os
import string
import tracemalloc
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from turnmeter.llm import bpe, queries
from turnmeter.llm.merges import PieceEncoder, Vocabulary
from turnmeter.llm.pretokenizer import Pretokenizer
from turnmeter.llm.ragged import RaggedArray
from turnmeter.llm.tables import read_table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"''''    stredvmlS1½é語😀!.\n\t\r\u00a0\u0085\u0301\u3000\0",
    "'ll",
    "'re",
    "'ve",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return Vocabulary.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(count)
    ]


def pretokenize(texts: list[str]) -> RaggedArray:
    return Pretokenizer().pieces(RaggedArray.from_binary(pa.array(texts)))


def test_pretokenizer_matches_reference_regex():
    texts = generate_edge_case_texts(30_000)
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert pretokenize(texts).to_binary().to_pylist() == expected


@pytest.mark.parametrize("max_bytes", [1, 7, 64])
def test_chunked_pretokenization_matches_reference_regex(max_bytes):
    texts = [
        "".join(generate_edge_case_texts(1_500)),
        "",
        "語" * 200 + " " * 200 + "we're",
        *generate_edge_case_texts(200),
    ]
    chunks = Pretokenizer().piece_chunks(
        RaggedArray.from_binary(pa.array(texts)), max_bytes
    )
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert [
        piece for chunk in chunks for piece in chunk.to_binary().to_pylist()
    ] == expected


def test_chunk_size_is_bounded_for_long_text_without_spaces():
    text = RaggedArray.from_binary(pa.array(["語語語。" * 5_000]))
    chunk_sizes = [
        len(chunk.values)
        for chunk in Pretokenizer().piece_chunks(text, max_bytes=1_000)
    ]
    assert max(chunk_sizes) <= 1_000 and sum(chunk_sizes) == len(text.values)


def test_long_word_encoding_matches_tiktoken(vocabulary, library):
    rng = Random(1)
    alphabets = [
        "a",
        "ab",
        "the",
        " ",
        "-=.",
        "01",
        "etaoinsr",
        "éèñü",
        "日本語の",
        "\n ",
    ]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(49, 700)))
        for alphabet in alphabets * 50
    ]
    expected = [token for word in words for token in library.encode_ordinary(word)]
    assert (
        PieceEncoder(vocabulary).encode(pretokenize(words)).values.tolist() == expected
    )


def test_encoding_very_long_word_uses_bounded_memory(vocabulary):
    word = "".join(Random(1).choices(string.ascii_lowercase, k=100_000))
    encoder = PieceEncoder(vocabulary)
    encoder.encode(pretokenize([word[:100]]))
    pieces = pretokenize([word])
    tracemalloc.start()
    try:
        encoder.encode(pieces)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * len(word)


def test_code_point_encoding_matches_tiktoken(vocabulary, library):
    code_points = [
        code_point for code_point in range(0x33000) if not 0xD800 <= code_point < 0xE000
    ] + [0xE0001, 0x10FFFF]
    text = "".join(
        f"{chr(code_point)}'s1{chr(code_point)}" for code_point in code_points
    )
    assert PieceEncoder(vocabulary).encode(
        pretokenize([text])
    ).values.tolist() == library.encode_ordinary(text)


def test_encoding_matches_tiktoken_with_long_pieces_and_full_cache(vocabulary, library):
    encoder = PieceEncoder(vocabulary, cached_pieces=10)
    long_pieces = [
        "a" * 47,
        "a" * 48,
        "a" * 49,
        " " * 999,
        "=-" * 500,
        "語" * 300,
        generate_text(1, 9_000).replace(" ", ""),
    ]
    for text in (
        generate_text(1, 200),
        "\n".join(long_pieces),
        generate_text(1, 300),
        "",
    ):
        assert encoder.encode(
            pretokenize([text])
        ).values.tolist() == library.encode_ordinary(text)


def test_in_vocabulary_piece_encodes_as_single_token_without_merge_path():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert PieceEncoder(vocabulary).encode(
        pretokenize(["abc", "abcd"])
    ).to_lists().to_pylist() == [[300], list(b"abcd")]
    with pytest.raises(ValueError, match="no token for byte 0"):
        Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip_with_correct_offsets(spark, vocabulary, library):
    rows = make_edge_case_rows() + list(enumerate(generate_edge_case_texts(300), 10))
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(create_documents_df(spark, rows)),
        vocabulary,
        decode=True,
    )
    decoded_rows = bpe.decode_tokens(
        encoded_df.withColumnRenamed("decoded", "at_once"), vocabulary
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text_bytes, offsets = (row.text or "").encode(), row.token_offsets
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == row.at_once == text_bytes and row.size == "mine"
        token_bytes = [
            text_bytes[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert token_bytes == library.decode_tokens_bytes(row.token_ids)


def test_invalid_utf8_and_token_ids_decode_to_replacement_character(spark, vocabulary):
    # The bytes and token IDs are intentionally invalid.
    invalid_text_df = spark.sql("select string(x'61ff') as text")
    assert collect_tuples(
        bpe.encode_texts(invalid_text_df, vocabulary, decode=True), "decoded"
    ) == [("a\ufffd".encode(),)]
    invalid_ids_df = spark.sql(
        "select explode(array(null, array(-5, null, 999999))) as token_ids"
    )
    assert collect_tuples(bpe.decode_tokens(invalid_ids_df, vocabulary), "decoded") == [
        (b"",),
        ("\ufffd".encode() * 3,),
    ]
    assert not bpe.encode_texts(create_documents_df(spark, []), vocabulary).collect()


def test_token_digests_match_tiktoken(spark, data_root, library):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in collect_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_tuples(queries.token_digests(spark, data_dir)) == expected
