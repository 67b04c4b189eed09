import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelmill.llm import queries
from funnelmill.llm.huffman import HuffmanCode, compute_code_lengths
from funnelmill.llm.token_store import read_tokens, write_tokens
from funnelmill.llm.tokenizing import tokenize
from tests.helpers import get_path_from_env, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read,
    with_conflicting_columns,
)


def get_tokenizer_path(name):
    return str(get_path_from_env("TOKENIZER_DIR") / name)


def encode_texts(tokenizer_name, texts, end_id):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, 12).map(lambda power: 3**power), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    lengths = tuple(compute_code_lengths(np.array(counts), max_bits).tolist())
    assert (
        lengths in valid_lengths
        and np.dot(lengths, counts) == np.dot(valid_lengths, counts).min()
    )


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode([2, 1, 0, 3, 3], block_tokens=3).encode(
        np.array([0, 1, 3, 4])
    )
    assert bits == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        6,
    ]
    with pytest.raises(ValueError):
        HuffmanCode([2, 1, 0, 3, 3], block_tokens=3).encode(np.array([2]))
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), max_bits=3)


@pytest.mark.parametrize("max_bits", [12, 20])
def test_block_decodes_independently_from_its_checkpoint(max_bits):
    ids = np.random.default_rng(0).zipf(1.5, 100_000) % 4096
    code = HuffmanCode(
        compute_code_lengths(np.bincount(ids), max_bits), block_tokens=64
    )
    bits, checkpoints = code.encode(ids)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert code.lengths.max() <= max_bits and 8 * len(bits) / len(
        ids
    ) < 1 - probabilities @ np.log2(probabilities)
    assert np.array_equal(code.decode(bits, checkpoints)[: len(ids)], ids)
    corrupted_bits = bytes(checkpoints[700] // 8) + bits[checkpoints[700] // 8 :]
    assert np.array_equal(
        code.decode(corrupted_bits, checkpoints[700:701]), ids[700 * 64 : 701 * 64]
    )


def test_token_store_returns_tokenizer_ids_in_order(spark, corpus):
    docs = sorted(read(corpus, "documents"), key=lambda doc: doc["doc_id"])
    encoded_docs = encode_texts(
        "word_bpe_49k.json", [doc["text"] for doc in docs], end_id=1
    )
    offsets = accumulate(
        (len(token_bytes) // 4 for token_bytes in encoded_docs), initial=0
    )
    result_df = queries.huffman_token_store(spark, corpus)
    assert collect_sorted_rows(result_df) == [
        (doc["doc_id"], offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc, offset, token_bytes in zip(docs, offsets, encoded_docs)
    ]
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}


def test_whole_text_tokens_round_trip_with_32_bit_ids_and_edge_cases(spark, folder):
    texts = [generate_prose(1, 90_000), "  two\n spaces", "same", "same", None]
    doc_ids = [2, None, 1, 1, 1]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    with pytest.raises(FileNotFoundError):
        read_tokens(folder)
    write_tokens(
        tokenize(docs_df, get_tokenizer_path("byte_bpe_50k.json"), end_id=70_000),
        folder,
        block_tokens=7,
    )
    offsets, stored_doc_ids, encoded_docs = zip(
        *collect_sorted_rows(read_tokens(folder).select("start", "doc_id", "ids"))
    )
    assert stored_doc_ids == (None, 1, 1, 1, 2) and offsets == (
        0,
        *accumulate(len(token_bytes) // 4 for token_bytes in encoded_docs[:-1]),
    )
    assert sort_rows(zip(stored_doc_ids, encoded_docs)) == sort_rows(
        zip(doc_ids, encode_texts("byte_bpe_50k.json", texts, 70_000))
    )


def test_tokenize_by_word_preserves_ids_or_rejects_tokenizer(spark):
    fragments = [
        *"aZéÿßİΣ\u0958\u0301'.,!&(4 \n\xa0\u2003",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "word",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(5000)
    ]
    docs_df = create_documents_df(spark, texts)
    rows = collect_sorted_rows(
        tokenize(
            docs_df, get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
        ).rows
    )
    uint32_ids = [np.frombuffer(ids, "<u2").astype("<u4").tobytes() for _, ids in rows]
    assert uint32_ids == encode_texts("word_bpe_49k.json", texts, 1)
    with pytest.raises(ValueError):
        tokenize(
            docs_df, get_tokenizer_path("byte_bpe_50k.json"), end_id=1, by_word=True
        )
