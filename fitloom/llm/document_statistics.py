"""Language-agnostic text statistics covering length, character classes and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fitloom.llm.arrays import (
    TextBuffer,
    WordBuffer,
    hash_windows,
    run_start_mask,
    slice_by_text_bytes,
)
from fitloom.plans.batches import ArrowColumn, list_column

# Any byte outside these classes counts as a symbol.
_BYTE_CLASSES = {
    "lower_share": b"abcdefghijklmnopqrstuvwxyz",
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": b" \t\v\f\r",
    "line_break_share": b"\n",
    "punctuation_share": b".,;:?'\"-()",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def document_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` of the full text as an array. Null or empty text yields all zeros."""

    @arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        stats = np.concatenate(
            [_compute_statistics(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
        )
        return list_column(
            stats.astype(np.float32).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return statistics(text)


def _compute_statistics(text: ArrowColumn) -> np.ndarray:
    texts = TextBuffer.of(text)
    num_docs = len(text)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_idx, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_idx
    bin_idx = np.repeat(
        np.arange(num_docs) * num_classes, texts.lengths
    ) + byte_to_class.take(texts.data)
    shares = (
        np.bincount(bin_idx, minlength=num_docs * num_classes).reshape(
            num_docs, num_classes
        )
        / np.maximum(texts.lengths, 1)[:, None]
    )

    words = texts.words()
    lines = texts.words(texts.data != ord("\n"))
    doc_idx = words.owners()
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    word_repeats, top_word_repeats = _count_duplicates(doc_idx, hashes, num_docs)
    return np.column_stack(
        [
            shares,
            np.log1p(words.counts),
            np.log1p(
                _mean_per_item(np.bincount(doc_idx, word_lengths, num_docs), words)
            ),
            _mean_per_item(np.bincount(doc_idx, word_lengths <= 3, num_docs), words),
            _mean_per_item(word_repeats, words),
            _mean_per_item(top_word_repeats, words),
            _mean_per_item(
                _count_duplicates(
                    doc_idx[2:][in_same_doc],
                    hash_windows(hashes, 3)[in_same_doc],
                    num_docs,
                )[0],
                words,
            ),
            _mean_per_item(
                _count_duplicates(lines.owners(), lines.hashes(), num_docs)[0], lines
            ),
        ]
    )


def _mean_per_item(totals: np.ndarray, items: WordBuffer) -> np.ndarray:
    return totals / np.maximum(items.counts, 1)


def _count_duplicates(
    doc_idx: np.ndarray, hashes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per document, in total and for its most frequent item, excluding first occurrences."""
    doc_bits = count.bit_length()
    run_starts = np.flatnonzero(
        run_start_mask(
            np.sort(doc_idx.astype(np.uint64) << 64 - doc_bits | hashes >> doc_bits)
        )
    )
    repeats = np.diff(run_starts, append=len(doc_idx)) - 1
    max_repeats = np.zeros(count, np.int64)
    np.maximum.at(max_repeats, doc_idx[run_starts], repeats)
    return np.bincount(doc_idx[run_starts], repeats, count), max_repeats
