"""Data profiling and feature preprocessing jobs for house tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, lit, sort_array, when

from fitloom.functions.targets import to_log_space
from fitloom.functions.values import named
from fitloom.jobs.results import JobResult, publish
from fitloom.operators import profile
from fitloom.operators.encoding import (
    CATEGORY_PREFIX,
    ColumnRoles,
    TableEncoder,
    infer_column_roles,
    fit_filling_encoder,
)
from fitloom.operators.outliers import OutlierCutoffs
from fitloom.plans.partitioning import union_with_key
from fitloom.sources.houses import (
    CODE_COLUMNS,
    LIVING_AREA_COLUMN,
    PRICE_COLUMN,
    feature_names,
    get_numeric_columns,
    read_all_labelled_houses,
    read_houses,
    read_raw_houses,
    read_labelled_houses,
    read_unlabelled_houses,
)
from fitloom.sources.tables import Source, require_columns

# Houses above this quantile of living area or price are outliers.
TRIM_QUANTILE = 0.99


def infer_house_column_roles(train: DataFrame) -> ColumnRoles:
    """Classify string and code columns as categorical and the remaining features as numeric."""
    return infer_column_roles(
        train, exclude=("id", PRICE_COLUMN), code_columns=CODE_COLUMNS
    )


def fit_linear_encoder(train: DataFrame) -> TableEncoder:
    """Fit the linear-model encoder: impute missing values, standardise numerics and one-hot encode categoricals."""
    return fit_filling_encoder(train, infer_house_column_roles(train), standardise=True)


def fit_cutoffs(train: DataFrame, quantile: float = TRIM_QUANTILE) -> OutlierCutoffs:
    """Fit the outlier cutoffs for living area and price."""
    require_columns(train, [LIVING_AREA_COLUMN])
    return OutlierCutoffs.fit(train, [LIVING_AREA_COLUMN, PRICE_COLUMN], quantile)


def census(spark: SparkSession, train: Source) -> JobResult:
    """Compute each feature's cardinality and the vector width if all features were one-hot encoded."""
    train_df = read_houses(spark, train)
    return JobResult(profile.cardinalities(train_df, feature_names(train_df)))


def estimate_census(spark: SparkSession, sold: Sequence[Source]) -> JobResult:
    """Estimate each feature's cardinality from sketches, without the cost of encoding."""
    houses = read_all_labelled_houses(spark, *sold)
    return JobResult(profile.approx_cardinalities(houses, feature_names(houses)))


def describe_numbers(spark: SparkSession, train: Source) -> JobResult:
    """Compute each numeric column's exact statistics for outlier removal, imputation and scaling."""
    train_df = read_houses(spark, train)
    return JobResult(
        profile.NumericProfile(
            train_df, get_numeric_columns(dict(train_df.dtypes))
        ).statistics({"q99": TRIM_QUANTILE})
    )


def estimate_quantiles(
    spark: SparkSession, sold: Sequence[Source], percents: Sequence[int] = (50, 99)
) -> JobResult:
    """Estimate percentiles (by default the medians and outlier cutoffs) from sketches in a single pass."""
    houses = read_all_labelled_houses(spark, *sold)
    return JobResult(
        profile.approx_quantiles(
            houses, get_numeric_columns(dict(houses.dtypes)), percents
        )
    )


def find_unseen_categories(
    spark: SparkSession, train: Source, dev: Source, test: Source
) -> JobResult:
    """Count dev and test values unseen in training, which an all-categorical encoding would ignore."""
    train_df = read_houses(spark, train)
    eval_df = union_with_key(
        "split",
        {
            "dev": read_unlabelled_houses(train_df, dev),
            "test": read_unlabelled_houses(train_df, test),
        },
    )
    return JobResult(
        profile.unseen_categories(
            train_df, eval_df, feature_names(train_df), by="split"
        )
    )


def trim_outliers(
    spark: SparkSession, train: Source, output: str, quantile: float = TRIM_QUANTILE
) -> JobResult:
    """Write houses at or below the living area and price cutoffs to ``kept``, and return each id's outlier status."""
    train_df = read_raw_houses(spark, train)
    cutoffs = fit_cutoffs(train_df, quantile)
    is_area_outlier = cutoffs.exceeds(LIVING_AREA_COLUMN)
    is_price_outlier = cutoffs.exceeds(PRICE_COLUMN)
    outlier_status = (
        when(is_area_outlier.isNull() | is_price_outlier.isNull(), "missing")
        .when(is_area_outlier & is_price_outlier, "both")
        .when(is_area_outlier, "area")
        .when(is_price_outlier, "price")
        .otherwise("kept")
    )
    status_counts = train_df.groupBy("id", outlier_status.alias("verdict")).agg(
        count("*").alias("copies")
    )
    cutoff_cols = {
        "area_cutoff": cutoffs.cutoff(LIVING_AREA_COLUMN),
        "price_cutoff": cutoffs.cutoff(PRICE_COLUMN),
    }
    result_df = status_counts.select("id", "copies", "verdict").withColumns(cutoff_cols)
    report = {"rows_removed": train_df.where(~cutoffs.keeps()).count()}
    return JobResult(
        result_df,
        report,
        publish(output, report, tables={"kept": cutoffs.trim(train_df)}),
    )


def impute(spark: SparkSession, train: Source, test: Source) -> JobResult:
    """Impute missing values in the test set with the training medians and modes."""
    train_df = read_houses(spark, train)
    test_df = read_unlabelled_houses(train_df, test)
    return JobResult(fit_linear_encoder(train_df).impute(test_df))


def name_features(spark: SparkSession, train: Source) -> JobResult:
    """List the name and index of every feature in the typed feature vector."""
    return JobResult(fit_linear_encoder(read_houses(spark, train)).features())


def encode_for_linear(spark: SparkSession, train: Source, dev: Source) -> JobResult:
    """Build the dev design matrix for linear models in long format, using training set statistics."""
    train_df = read_houses(spark, train)
    dev_df = read_labelled_houses(train_df, dev)
    return JobResult(fit_linear_encoder(train_df).long_form(dev_df, "id"))


def encode_for_trees(spark: SparkSession, train: Source) -> JobResult:
    """Build the training matrix for tree models: remove outliers, impute, and add named indicators and log price."""
    train_df = read_houses(spark, train)
    trimmed_df = fit_cutoffs(train_df).trim(train_df)
    roles = infer_house_column_roles(train_df)
    encoder = fit_filling_encoder(trimmed_df, roles, standardise=False)
    indicator_names = (
        concat(
            lit(f"{CATEGORY_PREFIX}{column.name}_"), named(column.name).cast("string")
        )
        for column in encoder.one_hot.columns
    )
    distinct_df = trimmed_df.groupBy(*map(named, trimmed_df.columns)).agg(
        count("*").alias("copies")
    )
    result_df = encoder.impute(distinct_df).select(
        "id",
        "copies",
        *map(named, roles.numeric),
        sort_array(array(*indicator_names).cast("array<string>")).alias("indicators"),
        to_log_space(col(PRICE_COLUMN)).alias("log_price"),
    )
    return JobResult(result_df)
