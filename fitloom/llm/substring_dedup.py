"""Exact substring deduplication using recompression.

1. Every window of words gets an anchor from the corpus-wide grammar of `recompression`. Consecutive windows
   around one anchor form a segment.
2. Segments are grouped by anchor. A segment with a unique anchor has no duplicates. A segment whose
   fingerprint matches an earlier one's is a duplicate in full.
3. Where segments share an anchor but differ, as at the boundaries of a duplicate passage, their windows are
   verified individually using 128-bit fingerprints.

Identical segments, and those of an anchor with many distinct segments, are resolved map-side first. This prevents
very frequent passages and phrases from causing reducer skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    struct,
    when,
)

from fitloom.llm.arrays import (
    TextBuffer,
    hash_pairs,
    hash_windows,
    concat_ranges,
    run_start_mask,
    split_batches,
    slice_by_text_bytes,
)
from fitloom.llm.corpus import Corpus, join_by_id
from fitloom.llm.recompression import window_anchors
from fitloom.llm.spans import (
    covered_runs,
    new_spans,
    runs_by_text,
    resolve_spans,
    with_verdict,
    total_length,
)
from fitloom.plans.batches import to_ragged, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats

_REPEATED, _UNSURE = 1, 2
_WINDOWS_PER_CHUNK = 1 << 16
_COMMON_ANCHOR = 64
_BYTES_PER_SEGMENT = 24
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text binary"


def find_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Matching uses the original input, not the
    deduplicated text. Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining
    ``text``. Words are removed with their trailing whitespace; everything else is preserved.

    A null text has no words and stays null. Null and duplicate ids are handled as described in `Corpus`. Empty
    input produces an empty result.
    """
    return _remove_repeats(Corpus.of(docs), window).drop("rest")


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Apply `find_repeated_words`, preserving the input columns and dropping documents that lose all their words."""
    corpus = Corpus.of(docs)
    deduped_df = _remove_repeats(corpus, window)
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    # Use explode rather than a filter: predicate pushdown would evaluate the removal UDF twice.
    return corpus.restore(
        deduped_df.select(
            "rest", explode(when(should_keep, array("text"))).alias("text")
        )
    )


def _remove_repeats(corpus: Corpus, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("A window must have two words or more.")

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_ranges(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_ranges(text[rows], starts[rows], ends[rows], window)
                for rows in slice_by_text_bytes(text)
            ]
        )

    joined_df = join_by_id(
        corpus.frame, _find_repeated_windows(corpus, window), "doc_id", "left"
    )
    remaining_text = when(col("has_text"), col("cut.text").cast("string")).alias("text")
    return joined_df.select(
        "doc_id",
        "rest",
        col("text").isNotNull().alias("has_text"),
        remove_ranges("text", "starts", "ends").alias("cut"),
    ).select(
        "doc_id", "cut.n_words", "cut.n_removed", "cut.removed", remaining_text, "rest"
    )


def _find_repeated_windows(corpus: Corpus, window: int) -> SizedFrame:
    """Return the start position ranges of duplicate windows for each document that has any."""
    expected_spans = corpus.text_bytes / _BYTES_PER_SEGMENT
    segments_df = materialize(
        resolve_spans(
            corpus.texts,
            partial(_generate_segment_spans, window),
            _resolve_segments,
            expected_spans,
        )
    )

    candidates = materialize_with_stats(
        _ranges_for_verdict(segments_df, _UNSURE), windows=F.sum(total_length())
    )
    texts_df = join_by_id(corpus.texts, candidates, "doc_id")
    verified_df = resolve_spans(
        texts_df,
        partial(_generate_window_spans, window),
        _resolve_duplicates,
        candidates.totals["windows"] or 0,
    )

    duplicates_df = _ranges_for_verdict(segments_df, _REPEATED).unionByName(
        _ranges_for_verdict(verified_df, _REPEATED)
    )
    ranges_df = duplicates_df.groupBy("doc_id").agg(
        collect_list(struct("starts", "ends")).alias("parts")
    )
    return materialize_with_stats(
        ranges_df.select(
            "doc_id",
            *(flatten(f"parts.{name}").alias(name) for name in ("starts", "ends")),
        )
    )


def _ranges_for_verdict(settled: DataFrame, verdict: int) -> DataFrame:
    def filter_by_verdict(col_name: str) -> Column:
        return F.filter(col_name, lambda _, i: col("verdicts")[i] == verdict).alias(
            col_name
        )

    matching_df = settled.where(array_contains("verdicts", verdict))
    return matching_df.select(
        col("owner").alias("doc_id"),
        filter_by_verdict("starts"),
        filter_by_verdict("ends"),
    )


def _generate_segment_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one span of window starts per segment, with its anchor as key and its fingerprint as value."""
    for batch in split_batches(batches):
        words = TextBuffer.of(batch["text"]).words()
        doc_ids = to_vector(batch["doc_id"])
        symbols = words.hashes(seed=1)
        hashes = words.hashes(seed=2)
        word_rows = words.owners()
        for offset in range(0, len(hashes) - window + 1, _WINDOWS_PER_CHUNK):
            chunk = slice(offset, offset + _WINDOWS_PER_CHUNK + window - 1)
            start_rows = word_rows[chunk][: 1 - window]
            end_rows = word_rows[chunk][window - 1 :]
            anchors, occurrences = window_anchors(symbols[chunk], window)
            bounds = np.flatnonzero(
                np.append(run_start_mask(occurrences, start_rows, end_rows), True)
            )
            is_within_doc = start_rows[bounds[:-1]] == end_rows[bounds[:-1]]
            starts = bounds[:-1][is_within_doc]
            lengths = np.diff(bounds)[is_within_doc]
            # The first and last windows of a segment overlap at the anchor, so together they cover the segment.
            fingerprints = hash_windows(hashes[chunk], window)
            yield new_spans(
                key=anchors[starts],
                value=hash_pairs(
                    fingerprints[starts] + lengths.astype(np.uint64),
                    fingerprints[starts + lengths - 1],
                ),
                owner=doc_ids[start_rows[starts]],
                start=offset + starts - words.bounds[start_rows[starts]],
                length=lengths,
            )


def _generate_window_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one span per candidate window, with its 128-bit fingerprint split across key and value."""
    for batch in split_batches(batches):
        words = TextBuffer.of(batch["text"]).words()
        (starts, counts), (ends, _) = to_ragged(batch["starts"]), to_ragged(
            batch["ends"]
        )
        rows = np.repeat(np.repeat(np.arange(len(batch)), counts), ends - starts)
        positions = concat_ranges(starts, ends - starts)
        key, value = (
            hash_windows(words.hashes(seed), window, seed)[
                words.bounds[rows] + positions
            ]
            for seed in (1, 2)
        )
        yield new_spans(
            key=key,
            value=value,
            owner=to_vector(batch["doc_id"])[rows],
            start=positions,
            length=1,
        )


def _resolve_duplicates(
    spans: np.ndarray, _final: bool
) -> tuple[np.ndarray, np.ndarray]:
    is_first = run_start_mask(spans["key"], spans["value"])
    return spans[is_first], with_verdict(spans[~is_first], _REPEATED)


def _resolve_segments(spans: np.ndarray, final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Resolve duplicate segments and flag distinct segments that share an anchor for verification.

    Distinct segments stay pending until the final pass, unless their anchor has too many. In that case they are
    flagged early and replaced by one zero-length placeholder.
    """
    distinct, duplicates = _resolve_duplicates(spans, final)
    is_run_start = run_start_mask(distinct["key"])
    anchor_ids = np.cumsum(is_run_start) - 1
    needs_verification = np.bincount(anchor_ids)[anchor_ids] > (
        1 if final else _COMMON_ANCHOR
    )
    placeholders = distinct[is_run_start & needs_verification]
    placeholders["value"] = placeholders["length"] = 0
    pending = np.concatenate([distinct[~needs_verification], placeholders])
    return pending, np.concatenate(
        [duplicates, with_verdict(distinct[needs_verification], _UNSURE)]
    )


def _remove_word_ranges(
    text: pa.Array, starts: pa.Array, ends: pa.Array, window: int
) -> pa.StructArray:
    buffer = TextBuffer.of(text)
    words = buffer.words()
    run_starts, run_ends = covered_runs(starts, ends, window, words.bounds)
    rows = np.searchsorted(words.bounds, run_starts, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(buffer.data))[run_ends], buffer.bounds[rows + 1]
    )
    fields = {
        "n_words": words.counts,
        "n_removed": np.bincount(rows, run_ends - run_starts, len(text)).astype(
            np.int64
        ),
        "removed": runs_by_text(run_starts, run_ends, words.bounds),
        "text": buffer.without(words.starts[run_starts], byte_ends),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
