import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitloom.llm import queries, tokens
from fitloom.llm.packing import assemble_sequences, pack_pieces, min_new_sequences
from fitloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from fitloom.plans.partitioning import create_local_frame
from fitloom.plans.ranking import SLICE_BYTES_SETTING
from tests.llm.corpora import EDGE_CASE_TEXTS, HASH_COLLISION_PAIR, documents
from tests.support import read_rows

SCHEMA = (
    "doc_id bigint, piece int, length bigint, id string, size string, offset string"
)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 8)
    monkeypatch.setattr(tokens, "_REMEMBERED_TOKENS", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 2024, we'll seé ́a ΟΔΟΣ Σ",
        "one<|endoftext|>b <|endoftext|> 's",
        "one " * 63,
    ]
    rows = [
        *enumerate([*HASH_COLLISION_PAIR, " ".join(HASH_COLLISION_PAIR), *texts]),
        (3, "one"),
        (None, "one " * 64),
    ]
    monkeypatch.setattr(tokens, "share_out", lambda docs: docs.coalesce(1))
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(name), capacity=64, end_id=1
    )
    assert Counter(map(tuple, pieces_df.collect())) == Counter(
        reference_chunks(rows, name, 64)
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).integers(1, 101, 1500).tolist(),
        [34] * 500,
        [1] * 1000 + [100, 60],
        [7],
    ],
    ids=["mixed", "ties", "tiny", "single"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, lengths):
    rows = [
        (i // 2 or None, 0, length, "theirs", "theirs", "theirs")
        for i, length in enumerate(lengths)
    ]
    packed = pack_pieces(
        create_local_frame(spark, rows, SCHEMA), capacity=100
    ).collect()
    assert Counter(row[:5] for row in packed) == Counter(row[:5] for row in rows)
    assert count_valid_sequences(packed, 100) <= 1.005 * best_fit_decreasing(
        lengths, 100
    )


def test_packing_is_independent_of_range_partitioning(spark, configure):
    pieces_df = create_local_frame(
        spark,
        [(doc_id, 0, (2, 3, 5, 5, 7, 8)[doc_id % 6]) for doc_id in range(300)],
        SCHEMA,
    )
    expected = sorted(pack_pieces(pieces_df, capacity=10).collect())
    configure(SLICE_BYTES_SETTING, 3000)
    assert sorted(pack_pieces(pieces_df, capacity=10).collect()) == expected


def test_assemble_sequences_concatenates_token_ids(spark):
    rows = [(1, "a b c d e"), (2, None), (3, "f")]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER),
        capacity=8,
        end_id=1,
    )
    token_ids = {
        chunk[0]: chunk[-1] for chunk in reference_chunks(rows, queries.TOKENIZER, 8)
    }
    sequences = (
        assemble_sequences(pack_pieces(pieces_df, capacity=8))
        .drop("sequence_id")
        .collect()
    )
    # The two longest pieces each start a sequence; best fit puts the last in the one with less free space.
    assert sorted(sequences) == [
        ([1, 2], [6, 1], token_ids[1] + token_ids[2]),
        ([3], [2], token_ids[3]),
    ]


@pytest.mark.parametrize(
    "pieces, gaps, needed",
    [([4] * 5, [], 3), ([6, 1], [5, 5], 1), ([3, 3, 4], [10], 0)],
)
def test_min_new_sequences_returns_lower_bound(pieces, gaps, needed):
    assert (
        min_new_sequences(
            *(
                np.bincount(np.array(sizes, int), minlength=11)
                for sizes in (pieces, gaps)
            )
        )
        == needed
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(create_local_frame(spark, [(1, 0, length)], SCHEMA), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.tokenize_with_defaults(documents(spark, [])), 4096
        ).collect()
        == []
    )


def test_packed_pieces_query_is_close_to_best_fit_decreasing(spark, tiny):
    packed = queries.packed_pieces(spark, tiny).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, queries.TOKENIZER, 4096)
    ]
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        count_valid_sequences(packed, 4096)
        <= best_fit_decreasing([row.length for row in packed], 4096) + 1
    )
