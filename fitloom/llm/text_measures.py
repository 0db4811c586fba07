"""Text repetition metrics and histogram distance, implemented as built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fitloom.llm.corpus import WORD_PATTERN


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def repeated_line_count(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(lines, lambda arr: size(arr) - size(array_distinct(arr))).cast(
        "bigint"
    )


def repeated_word_count(words: Column, width: int = 3) -> Column:
    """Count the words covered by duplicate n-grams of ``width`` words, including first occurrences.

    Sorting n-grams by their 64-bit hash makes duplicates adjacent, so no shuffle is needed. The start position is
    packed into the low bits of the sort key, because Spark sorts numbers many times faster than structs.
    """

    def hash_ngrams(tokens: Column) -> Column:
        first_words = F.slice(tokens, 1, greatest(size(tokens) - width + 1, lit(0)))
        return transform(
            first_words,
            lambda word, i: xxhash64(
                word, *(tokens[i + offset] for offset in range(1, width))
            ),
        )

    def find_duplicate_starts(hashes: Column) -> Column:
        def scan_sorted_keys(mask: Column, sorted_keys: Column) -> Column:
            def is_duplicate(key: Column, i: Column) -> Column:
                prev_hash, next_hash = (
                    hashes[get(sorted_keys, i + offset).bitwiseAND(mask)]
                    for offset in (-1, 1)
                )
                return (hashes[key.bitwiseAND(mask)] == prev_hash) | (
                    hashes[key.bitwiseAND(mask)] == next_hash
                )

            return sort_array(
                transform(
                    F.filter(sorted_keys, is_duplicate),
                    lambda key: key.bitwiseAND(mask),
                )
            )

        def sort_and_scan(mask: Column) -> Column:
            keys = transform(
                hashes,
                lambda ngram_hash, i: ngram_hash.bitwiseAND(
                    bitwise_not(mask)
                ).bitwiseOR(i),
            )
            return evaluate_once(
                sort_array(keys),
                lambda sorted_keys: scan_sorted_keys(mask, sorted_keys),
            )

        return evaluate_once(
            F.pow(2, length(F.bin(size(hashes)))).cast("bigint") - 1, sort_and_scan
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
            )
        )

    return evaluate_once(
        evaluate_once(evaluate_once(words, hash_ngrams), find_duplicate_starts),
        count_covered_words,
    ).cast("bigint")


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance (0 to 1) between two histograms, or null if either is empty."""

    def normalize(histogram: Column) -> Column:
        return evaluate_once(
            total(histogram),
            lambda total_count: transform(
                histogram, lambda count: try_divide(count, total_count)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(p)

    terms = zip_with(
        evaluate_once(counts, normalize),
        evaluate_once(reference, normalize),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(total(terms)) / 2)
