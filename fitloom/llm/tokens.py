"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from fitloom.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    split_batches,
)
from fitloom.llm.corpus import share_out
from fitloom.plans.batches import to_ragged, to_vector

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_RANGE_DTYPE = np.dtype([("start", np.int32), ("count", np.int32)])
_BYTES_AT_ONCE = 1 << 20
_REMEMBERED_TOKENS = 2_500_000
_CHARACTERS_PER_CALL = 1 << 12
# Texts that differ only in whitespace, used to detect whether a tokenizer ignores it.
_WHITESPACE_PROBES = ("it's a test, 12", " it's\n\na \t test,\r\n12 ")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (packed as little-endian uint32). The tokenizer file must be in the ``tokenizers`` library format and is read
    only on the driver.

    A null text is treated as empty and yields a single one-token piece. Every row is treated as a document, even if
    its id is null or duplicated, since a data mixture repeats documents on purpose.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold one token or more.")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_AT_ONCE):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _CachingEncoder(
                    broadcast.value["definition"]
                )
            yield _build_pieces_batch(
                batch["doc_id"],
                *broadcast.value["encoder"].encode(batch["text"]),
                capacity,
                end_id,
            )

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    return (
        share_out(docs)
        .select(col("doc_id").cast("bigint"), text)
        .mapInArrow(tokenize_partition, _PIECES_SCHEMA)
    )


class _CachingEncoder:
    """Encoder that caches token ids per word if the tokenizer ignores whitespace, and encodes whole texts otherwise.

    The cache maps each word's bytes to the start and count of its token ids in a fixed-size pool.
    """

    def __init__(self, definition: str) -> None:
        # Import lazily: only sequence packing needs this package, so the other operators work without it.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.large_binary())
        self._places = np.zeros(0, _TOKEN_RANGE_DTYPE)
        self._pool = np.empty(_REMEMBERED_TOKENS, np.uint32)
        self._used = 0

    @cached_property
    def _drops_space(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        expected_ids = [
            token_id
            for word in _WHITESPACE_PROBES[0].split()
            for token_id in self._ids_of(word)
        ]
        return all(token.split() == [token] for token in added_tokens) and all(
            self._ids_of(text) == expected_ids for text in _WHITESPACE_PROBES
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text."""
        if not self._drops_space:
            ids, counts = to_ragged(
                pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.uint32()))
            )
            return ids, counts_to_offsets(counts)
        words = TextBuffer.of(texts).words()
        dict_encoded = words.as_column().dictionary_encode()
        ranges = self._look_up(dict_encoded.dictionary).take(
            to_vector(dict_encoded.indices)
        )
        return (
            self._pool.take(concat_ranges(ranges["start"], ranges["count"])),
            counts_to_offsets(ranges["count"])[words.bounds],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's token range in the pool. Once it is full, new ranges are valid only until the next call."""
        matches = pc.index_in(self._words, words)
        is_new = np.ones(len(words), bool)
        hit_indices = to_vector(matches.drop_null())
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        ids, counts = self._encode_words(
            to_vector(new_words.cast(pa.large_string())).tolist()
        )
        end = self._used + len(ids)
        if end > len(self._pool):
            self._pool = np.pad(self._pool, (0, 2 * len(ids)))
        self._pool[self._used : end] = ids

        ranges = np.empty(len(words), _TOKEN_RANGE_DTYPE)
        ranges[hit_indices] = self._places[to_vector(matches.is_valid())]
        ranges["start"][is_new], ranges["count"][is_new] = (
            self._used + counts_to_offsets(counts)[:-1],
            counts,
        )
        if end <= _REMEMBERED_TOKENS:
            self._words = (
                pa.chunked_array([*self._words.chunks, new_words])
                if len(new_words)
                else self._words
            )
            self._places, self._used = np.append(self._places, ranges[is_new]), end
        return ranges

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word counts. Calls are batched; offsets map tokens back to words."""
        widths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ids, counts = [], np.empty(len(words), np.int64)
        for chunk in slice_by_size(widths, _CHARACTERS_PER_CALL):
            encoding = self._tokenizer.encode(
                " ".join(words[chunk]), add_special_tokens=False
            )
            starts = np.fromiter(
                map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
            )
            counts[chunk] = np.diff(
                starts.searchsorted(counts_to_offsets(widths[chunk]))
            )
            ids += encoding.ids
        return np.array(ids, np.uint32), counts

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    tokens = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
