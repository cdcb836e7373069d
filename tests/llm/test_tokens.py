"""Test token counting and sequence packing against the tokenizers library."""

import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rollbook.llm.packing_plan import (
    fit_repeats,
    enumerate_full_patterns,
    pack_residual,
    plan_sequences,
)
from rollbook.llm.token_counts import count_tokens, bpe_merged_length
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.made_up import make_documents, generate_text, table

FRAGMENTS = [
    *"a The it 's 'LL é é İ ı ſ ß ΟΔΟΣ Ж 中文 😀 12 ² . , ?! ... - _ \x00 \x1c \x85     ​ ́".split(
        " "
    ),
    *[" "] * 12,
    *["\n", "\t", "\r\n", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
]


def make_edge_case_texts():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a" * 20_000,
        generate_text(rng, 60_000),
        " ".join(f"a{chr(code)}B" for code in range(1, 1400)),
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return [*enumerate(texts), (None, "no id"), (1, ""), (1, "again")]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, tokenizer_dir, vocabulary, monkeypatch):
    monkeypatch.setattr("rollbook.llm.vocabulary._CACHED_CHUNKS", 3)
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{vocabulary}").encode
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_texts()]
    expected = Counter(
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    )
    assert (
        collect_rows(
            count_tokens(
                make_documents(spark, make_edge_case_texts()), vocabulary, tokenizer_dir
            )
        )
        == expected
    )


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark, tokenizer_dir):
    counts_df = count_tokens(
        spark.range(0).selectExpr("id AS doc_id", "'' AS text"),
        "word_bpe_49k.json",
        tokenizer_dir,
    )
    assert counts_df.count() == 0 and "Exchange" not in get_physical_plan(counts_df)


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert (
        bpe_merged_length(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert bpe_merged_length(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert bpe_merged_length(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1


def test_documents_round_trip_through_packed_sequences(
    spark, either_plan, tokenizer_dir
):
    rows, capacity = make_edge_case_texts()[:-3], 64
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents(spark, rows), "byte_bpe_50k.json", capacity, 2, tokenizer_dir
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: struct.unpack(f"<{len(row.ids) // 4}I", row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked[piece.doc_id]) and (
            piece.length == capacity or piece.piece == 0
        )
        unpacked[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]

    encode = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode
    assert unpacked == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    n_tokens = sum(map(len, unpacked.values()))
    assert (
        max(map(len, sequences.values())) <= capacity
        and sum(map(len, sequences.values())) == n_tokens
    )
    assert len(sequences) <= 1.01 * n_tokens / capacity


def test_packing_handles_null_ids_duplicate_rows_and_empty_tables(spark, tokenizer_dir):
    def pack_rows(rows):
        return pack_pieces(
            tokenize_and_split(
                make_documents(spark, rows), "byte_bpe_50k.json", 8, 2, tokenizer_dir
            ),
            8,
        )

    placements = collect_rows(
        pack_rows([(None, None), (1, ""), (1, "")]), "length", "sequence_id", "offset"
    )
    assert placements == Counter([(1, 0, 0), (1, 0, 1), (1, 0, 2)])
    assert pack_rows([]).count() == 0


def test_packing_rejects_vocabulary_that_drops_whitespace(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        tokenize_and_split(
            make_documents(spark, []), "word_bpe_49k.json", 8, 2, tokenizer_dir
        )


def test_packing_respects_large_capacity_and_rejects_oversized_piece(spark):
    rng = random.Random(1)
    pieces_df = table(
        spark,
        [(rng.randint(1, 5001),) for _ in range(300)] + [(5001,)],
        "length bigint",
    )
    sequence_lengths = (
        pack_pieces(pieces_df, 5001).groupBy("sequence_id").sum("length").collect()
    )
    assert max(total for _, total in sequence_lengths) <= 5001
    with pytest.raises(ValueError, match="not from 1 to 5000"):
        pack_pieces(pieces_df, 5000)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slots_by_length = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * count for length, count in pattern
        ) <= len(counts)
        slots_by_length.update({length: count * repeats for length, count in pattern})
    assert [slots_by_length[length] for length in range(1, len(counts) + 1)] == counts


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(21, np.int64)
    histogram[[8, 7, 5]] = 600
    assert fit_repeats(
        enumerate_full_patterns(histogram), histogram
    ).sum() == pytest.approx(600)
    assert sum(pattern.repeats for pattern in plan_sequences(histogram)) == 600
    assert sum(pattern.repeats for pattern in pack_residual(histogram.tolist())) > 650
