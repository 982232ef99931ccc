from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df
from tests.support import data_dir
from vaultloom.llm import queries, sentence_pieces, token_counts
from vaultloom.llm.merges import BoundedCache, tokenizer_path

WORD_TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)
PIECE_MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def jumbled(pieces) -> list[str]:
    """Generate random strings from vocabulary pieces and small alphabets to force deep backtracking."""
    rng = random.Random(1)
    vocab = [
        pieces.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(pieces))
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 40)))
        for alphabet in (vocab, vocab[:400], "ab ", "-=* \n", "'lrevst é")
        for _ in range(300)
    ]


def test_encode_and_decode_match_sentencepiece(spark, pieces, jumbled):
    texts = [*EDGE_CASE_TEXTS, *jumbled, "ab" * 50_000, " " * 5_001, "word " * 500_000]
    rows = collect_sorted_by_id(
        sentence_pieces.decode(
            sentence_pieces.encode(create_documents_df(spark, texts), PIECE_MODEL_PATH),
            PIECE_MODEL_PATH,
        )
    )
    expected = pieces.encode([text or "" for text in texts], add_eos=True)
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == pieces.decode(expected)


@pytest.mark.parametrize(("begin", "end"), [(False, False), (True, True)])
def test_bos_and_eos_ids_are_optional(spark, pieces, begin, end):
    rows = collect_sorted_by_id(
        sentence_pieces.encode(
            create_documents_df(spark, EDGE_CASE_TEXTS, 1),
            PIECE_MODEL_PATH,
            add_begin=begin,
            add_end=end,
        )
    )
    assert [row.ids for row in rows] == pieces.encode(
        [text or "" for text in EDGE_CASE_TEXTS], add_bos=begin, add_eos=end
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, pieces):
    rng = random.Random(2)
    candidate_ids = [*range(270), *[pieces.piece_to_id("▁"), 0, 1, 2, 259, 261] * 20]
    id_sequences = [
        None,
        [],
        *(rng.choices(candidate_ids, k=rng.randrange(1, 7)) for _ in range(3000)),
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id long, ids array<int>"
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(
            sentence_pieces.decode(ids_df, PIECE_MODEL_PATH)
        )
    ] == [pieces.decode(ids) if ids else "" for ids in id_sequences]


def test_token_counts_match_reference_tokenizer(spark, count, jumbled):
    texts = [
        *EDGE_CASE_TEXTS,
        *jumbled,
        "ab" * 50_000,
        "é" * 20_000,
        "word " * 300_000,
    ]
    rows = collect_sorted_by_id(
        token_counts.count_tokens(
            create_documents_df(spark, texts), WORD_TOKENIZER_PATH
        )
    )
    assert [row.n_tokens for row in rows] == [count(text) for text in texts]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.over_limit for row in rows] == [row.n_tokens > 2048 for row in rows]


def test_prefix_token_counts_match_encoding_each_prefix(spark, count, jumbled):
    for row in token_counts.with_prefix_token_counts(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, *jumbled[::5]]),
        WORD_TOKENIZER_PATH,
    ).collect():
        text = row.text or ""
        assert len(row.prefix_tokens) == len(text) + 1 and row.prefix_tokens[
            -1
        ] == count(text)
        assert all(
            num_tokens in (None, count(text[:length]))
            for length, num_tokens in enumerate(row.prefix_tokens)
        ), text
        assert None not in row.prefix_tokens or not text.isascii() or "<|" in text


@pytest.mark.parametrize("budget", [0, 7])
def test_truncation_returns_longest_prefix_within_token_budget(
    spark, count, jumbled, budget
):
    docs = token_counts.with_prefix_token_counts(
        create_documents_df(spark, [*EDGE_CASE_TEXTS[1:], *jumbled[::10]]),
        WORD_TOKENIZER_PATH,
    )
    docs = docs.withColumn(
        "cut",
        token_counts.truncate_to_budget(F.col("text"), F.col("prefix_tokens"), budget),
    )
    for row in token_counts.count_tokens(docs, WORD_TOKENIZER_PATH, budget).collect():
        valid_lengths = [
            length
            for length, num_tokens in enumerate(row.prefix_tokens)
            if num_tokens is not None
        ]
        assert (
            row.cut
            == row.text[
                : max(
                    length
                    for length in valid_lengths
                    if count(row.text[:length]) <= budget
                )
            ]
        )
        assert row.fitting_bytes == len(row.cut.encode())


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="drops white space"):
        token_counts.count_tokens(
            create_documents_df(spark, ["a"]), tokenizer_path("byte_bpe_50k.json")
        )


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, 10, len)
    assert [cache[f"w{i}"] for i in range(100)] == [f"W{i}" for i in range(100)]
    assert len(cache) <= 5


def test_queries_match_reference_tokenizers(spark, pieces, count):
    sf_dir = data_dir("sf0.001")
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{sf_dir}/documents.parquet")
        )
    ]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(queries.document_token_counts(spark, sf_dir))
    ] == list(map(count, texts))

    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.piece_round_trip(spark, sf_dir))
    ] == [
        (
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(pieces.decode(ids)),
        )
        for ids in pieces.encode(texts, add_eos=True)
    ]
