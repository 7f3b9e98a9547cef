"""Tests for tokenization and sequence packing: token preservation, sequence utilization and load balancing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cupel.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    attention_cost,
    pack_documents,
    plan_steps,
)
from cupel.llm.tokens import read_vocabulary, token_ids
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows

SMALL_LAYOUT = PackingConfig(tiers=(16, 32, 64), devices=2, device_tokens=128)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding_for_any_whitespace(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    fragments = [*"    \n\t\x1c\x85\xa0 　\x00é日1!", "the", "'s", "<|endoftext|>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 12)))
        for doc_id in range(3000)
    ] + [(-1, None)]
    actual = (
        documents(spark, rows)
        .select("text", token_ids(spark, read_vocabulary(name)))
        .collect()
    )
    assert [
        text
        for text, ids in actual
        if unpack_token_ids(ids) != encode_text(tokenizer, text)
    ] == []


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, vocabulary):
    pieces = pack_documents(
        documents(spark, EDGE_CASE_ROWS), vocabulary, end_id=7
    ).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(unpack_token_ids(piece.token_ids), piece.start)
    )
    tokenized_docs = [
        (row[0], [*encode_text(tokenizer, row[1]), 7]) for row in EDGE_CASE_ROWS
    ]
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert all(len(piece.token_ids) == 4 * piece.length > 0 for piece in pieces)


def test_sequences_are_full_and_contiguous_in_every_tier_and_pool(spark, vocabulary):
    rows = [
        (doc_id, random_text(doc_id, int(1.08 ** (doc_id % 50))))
        for doc_id in range(1500)
    ]
    pieces, repartitioned_pieces = (
        pack_documents(
            documents(spark, rows, n), vocabulary, 0, SMALL_LAYOUT, pool_bytes=40_000
        )
        for n in (1, 4)
    )
    assert_rows(pieces, repartitioned_pieces)
    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    for piece in pieces.collect():
        assert (
            sequences[piece.sequence_id]
            .token_ids[4 * piece.offset :]
            .startswith(piece.token_ids)
        )
    assert {row.tier for row in sequences.values()} == set(SMALL_LAYOUT.tiers)
    assert all(sum(row.lengths) <= row.tier for row in sequences.values())
    assert sum(sum(row.lengths) < row.tier for row in sequences.values()) <= 3
    device_batches = defaultdict(list)
    for row in sequences.values():
        device_batches[row.step_id, row.device].append(row.tier)
    assert all(len(set(tiers)) == 1 for tiers in device_batches.values())
    assert (
        len(
            {
                step
                for (step, _), tiers in device_batches.items()
                if sum(tiers) != SMALL_LAYOUT.device_tokens
            }
        )
        <= 3
    )


def test_fills_gaps_from_shorter_tiers_before_splitting():
    queues = {
        16: [Piece(4, 0), Piece(14, 1)],
        32: [Piece(20, 2)],
        64: [Piece(40, 3), Piece(50, 4)],
    }
    expected = [[Piece(50, 4), Piece(14, 1)], [Piece(40, 3), Piece(20, 2), Piece(4, 0)]]
    assert list(plan_steps(queues, SMALL_LAYOUT)) == [(64, expected)]


def test_splits_pieces_that_cannot_be_packed_together():
    ((_, sequences),) = plan_steps(
        {16: [], 32: [], 64: [Piece(40, row) for row in range(3)]}, SMALL_LAYOUT
    )
    assert sorted(
        sum(piece.length for piece in sequence) for sequence in sequences
    ) == [56, 64]


def test_attention_cost_is_balanced_within_steps():
    rng = random.Random(0)
    queues = {tier: [] for tier in SMALL_LAYOUT.tiers}
    for row, length in enumerate(sorted(rng.randint(1, 64) for _ in range(2000))):
        queues[min(tier for tier in SMALL_LAYOUT.tiers if tier >= length)].append(
            Piece(length, row)
        )
    costs = [
        list(map(attention_cost, sequences))
        for _, sequences in plan_steps(queues, SMALL_LAYOUT)
    ]
    assert sum(map(sum, costs)) > 0.98 * sum(max(step) * len(step) for step in costs)


@pytest.mark.parametrize(
    "mistake",
    [{"tiers": ()}, {"tiers": (512, 256)}, {"devices": 0}, {"device_tokens": 512}],
)
def test_invalid_packing_config_raises(mistake):
    with pytest.raises(ValueError):
        PackingConfig(**mistake)
