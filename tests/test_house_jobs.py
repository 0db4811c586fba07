import math
from collections import defaultdict
from dataclasses import replace
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from fitloom.jobs import house_features
from fitloom.queries import deliveries, houses, streams
from fitloom.queries.folders import split_paths
from fitloom.sources.houses import HOUSE_TYPES, get_numeric_columns
from tests.by_hand import HouseModel, normalize_missing
from tests.support import assert_rows, read_rows

TOLERANCE = 1e-7


class HouseReference:
    """Train, dev and test splits of the house dataset, with cached reference models."""

    def __init__(self, folder):
        self.paths = split_paths(folder, "house", "train", "dev", "test")
        self.train, self.dev, self.test = (
            read_rows(folder, f"house_{split}") for split in ("train", "dev", "test")
        )
        self.model = cache(self._fit)

    def _fit(self, typed=True, alpha=0.0, with_dev=False):
        return HouseModel(self.train + self.dev * with_dev, typed, alpha)


@pytest.fixture(scope="module")
def data(rough):
    return HouseReference(rough)


def test_categorical_validation(spark, rough, data):
    model = data.model(typed=False)
    expected = (len(data.train), len(data.dev), len(model.names), model.rmsle(data.dev))
    assert_rows(houses.categorical_validation(spark, rough), [expected], TOLERANCE)


def test_categorical_extremes(spark, rough, data):
    model = data.model(typed=False)
    assert_rows(
        houses.categorical_extremes(spark, rough),
        [(*row, math.expm1(model.intercept)) for row in model.extremes()],
        TOLERANCE,
    )


def test_categorical_submission(spark, rough, data):
    assert_rows(
        houses.categorical_submission(spark, rough),
        data.model(typed=False, with_dev=True).prices(data.test),
        TOLERANCE,
    )


def test_typed_report(spark, rough, data):
    model = data.model()
    summary = len(model.names), model.rmsle(data.dev)
    assert_rows(
        houses.typed_report(spark, rough),
        [(*row, *summary) for row in model.extremes()],
        TOLERANCE,
    )


def test_typed_submission(spark, rough, data, either_plan):
    assert_rows(
        houses.typed_submission(spark, rough),
        data.model(with_dev=True).prices(data.test),
        TOLERANCE,
    )


def test_error_by_district(spark, rough, data):
    model = data.model()
    rows_by_district = defaultdict(list)
    for row in data.dev:
        rows_by_district[normalize_missing(row["district"]) or ""].append(row)
    expected = [
        (
            district,
            len(rows),
            np.mean([row["saleprice"] for row in rows]),
            np.expm1(model.scores(rows)).mean(),
            model.rmsle(rows),
        )
        for district, rows in rows_by_district.items()
    ]
    assert_rows(houses.error_by_district(spark, rough), expected, TOLERANCE)


def test_saved_model_scores_raw_records(spark, rough, data):
    records = [
        row.asDict()
        for row in deliveries.house_records(spark, rough)
        .where("split = 'test'")
        .collect()
    ]
    expected = [
        (row["file_id"], row["record_no"], *price)
        for row, price in zip(records, data.model().prices(records))
    ]
    assert_rows(houses.saved_model_scoring(spark, rough), expected, TOLERANCE)


def test_saved_model_scores_stream(spark, rough, data):
    assert_rows(
        streams.house_pricing(spark, rough), data.model().prices(data.test), TOLERANCE
    )


def test_approx_cardinality_covers_train_and_dev(spark, rough, data):
    actual = houses.approx_cardinality(spark, rough).collect()
    values_by_column = {
        name: {normalize_missing(row[name]) for row in data.train + data.dev}
        for name in data.test[0]
        if name != "id"
    }
    assert sorted(row.column_name for row in actual) == sorted(values_by_column)
    for row in actual:
        distinct_values = values_by_column[row.column_name]
        assert row.has_missing == (
            None in distinct_values
        ) and row.width_estimate == sum(other.estimate for other in actual)
        assert row.estimate >= 1 and abs(
            row.estimate - len(distinct_values)
        ) <= math.ceil(0.05 * len(distinct_values))
    null_year_df = (
        spark.read.parquet(data.paths[1])
        .limit(1)
        .withColumn("sold_year", lit(None).cast("double"))
    )
    valid_year_df = spark.read.parquet(data.paths[0]).where(
        "sold_year between 1 and 9999"
    )
    cardinality_df = house_features.estimate_census(
        spark, [valid_year_df, null_year_df]
    ).table
    assert cardinality_df.where("column_name = 'sold_year'").first().has_missing


def test_approx_quantiles_cover_train_and_dev(spark, small):
    data = HouseReference(small)
    actual = houses.approx_quantiles(spark, small).collect()
    assert sorted((row.column_name, row.pct) for row in actual) == sorted(
        product(get_numeric_columns(HOUSE_TYPES), (50, 99))
    )
    for row in actual:
        column_values = (
            normalize_missing(house[row.column_name]) for house in data.train + data.dev
        )
        values = np.array([value for value in column_values if value is not None])
        quantile = row.pct / 100
        assert (
            row.n_present == len(values)
            and values.min() <= row.estimate <= values.max()
        )
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_trim_outliers_writes_retained_rows_unchanged(spark, data, tmp_path):
    result = house_features.trim_outliers(spark, data.paths[0], str(tmp_path))
    retained_df = spark.read.parquet(f"{result.path}/kept")
    expected_df = spark.read.parquet(data.paths[0]).join(
        result.table.where("verdict = 'kept'"), "id", "left_semi"
    )
    assert (
        retained_df.count()
        == expected_df.count()
        == len(data.train) - result.report["rows_removed"]
    )
    assert retained_df.exceptAll(expected_df).isEmpty()
