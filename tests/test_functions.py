import math
import re
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from fitloom.functions import targets, text, values


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_missing_markers_require_exact_match(spark):
    non_markers = ["na", " NA", "none", "?", " "]
    actual = apply_column_function(
        spark, values.without_markers, [*values.MISSING_MARKERS, None, *non_markers]
    )
    assert actual == [None] * (len(values.MISSING_MARKERS) + 1) + non_markers


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "+5.": 5.0, "1E3": 1000.0, "2e-2": 0.02}
    invalid = [
        "1d",
        "1f",
        "0x1F",
        "1,710",
        "65 ft",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert apply_column_function(spark, values.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_whole_number_accepts_at_most_eighteen_digits(spark):
    cases = {
        " +7 ": 7,
        "-007": -7,
        "9" * 18: int("9" * 18),
        "1" * 19: None,
        "7.0": None,
        "- 7": None,
        "": None,
    }
    assert apply_column_function(spark, values.parse_whole_number, cases) == list(
        cases.values()
    )


def test_numbers_are_formatted_without_exponent_or_trailing_zeros(spark):
    numbers = [65.0, 1.5, -2.25, 1e7, 3e9, 12345678.5, -1.25e21, 1e-4, -3.5e-7, 0.1]
    expected = [np.format_float_positional(number, trim="-") for number in numbers]
    assert apply_column_function(
        spark, values.plain_number, [*numbers, -0.0, None], "double"
    ) == [*expected, "0", None]


def test_round_half_even_matches_numpy(spark):
    numbers = [0.125, 0.135, 1.015, 2.675, 33.333]
    assert (
        apply_column_function(
            spark, lambda x: values.round_half_even(x, 2), numbers, "double"
        )
        == np.round(numbers, 2).tolist()
    )


def test_positive_label_requires_exact_match(spark):
    assert apply_column_function(
        spark, lambda x: targets.encode_label(x, "+", -1), ["+", "+ ", "-", "", None]
    ) == [1, -1, -1, -1, -1]
    assert apply_column_function(
        spark, lambda x: targets.decode_label(x > 0, "+", "-"), [0.5, 0.0], "double"
    ) == ["+", "-"]


def test_log_space_round_trip_and_floor(spark):
    round_tripped = apply_column_function(
        spark,
        lambda x: targets.from_log_space(targets.to_log_space(x)),
        [0.0, 2e5],
        "double",
    )
    assert round_tripped == pytest.approx([0.0, 2e5])
    clipped = apply_column_function(
        spark, lambda x: targets.from_log_space(x, 0.0), [-1.0, 1.0, None], "double"
    )
    assert clipped == [0.0, pytest.approx(math.e - 1), None]


@pytest.mark.parametrize("target", [-0.5, None, math.nan])
def test_invalid_target_raises_instead_of_being_dropped(spark, target):
    with pytest.raises(SparkRuntimeException, match="present and not negative"):
        apply_column_function(spark, targets.to_log_space, [1.0, target], "double")


def test_whitespace_tokenization_matches_python_split(spark):
    all_characters = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    assert apply_column_function(spark, text.tokens, [all_characters]) == [
        all_characters.split()
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("abİΣé\u0301_7,😀 \t\n\xa0\u200b", max_size=14),
        min_size=40,
        max_size=40,
    )
)
def test_tokens_and_ngrams_match_python_reference(spark, sentences):
    def compute_expected(sentence):
        words = re.findall(r"\w\w+", sentence.lower())
        normalized = re.sub(r"\s\s+", " ", sentence.lower())
        char_ngrams = [
            normalized[i : i + size]
            for size in (3, 4, 5)
            for i in range(len(normalized) - size + 1)
        ]
        return (
            sentence.strip(),
            sentence.split(),
            words + [*map(" ".join, zip(words, words[1:]))],
            char_ngrams,
        )

    def extract_terms(x):
        return struct(
            text.strip(x), text.tokens(x), text.word_ngrams(x), text.char_ngrams(x)
        )

    assert list(map(tuple, apply_column_function(spark, extract_terms, sentences))) == [
        compute_expected(sentence or "") for sentence in sentences
    ]


def test_long_text_is_not_truncated(spark):
    def count_ngrams(x):
        return array(F.size(text.word_ngrams(x, 1, 3)), F.size(text.char_ngrams(x)))

    assert apply_column_function(spark, count_ngrams, ["éa " * 300_000]) == [
        [3 * 300_000 - 3, 3 * 900_000 - 9]
    ]
