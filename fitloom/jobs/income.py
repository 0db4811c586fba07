"""Jobs that classify incomes by the vote of the nearest training rows, and tune and audit that classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from fitloom.functions.targets import decode_label, encode_label
from fitloom.functions.values import named, round_half_even
from fitloom.jobs.results import (
    JobResult,
    Report,
    publish,
    read_report,
    collect_report_rows,
)
from fitloom.operators import metrics
from fitloom.operators.encoding import (
    TableEncoder,
    infer_column_roles,
    fit_categorical_encoder,
    fit_distance_encoder,
)
from fitloom.operators.neighbours import (
    MANHATTAN,
    Metric,
    NeighbourIndex,
    Neighbours,
    Queries,
    majority_vote,
    pair_distances,
    vote_rates,
)
from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.operators.profile import cardinalities
from fitloom.plans.checkpoints import materialize, materialize_with_stats, scratch_path
from fitloom.plans.partitioning import (
    create_local_frame,
    union_with_key,
    run_concurrently,
)
from fitloom.plans.ranking import sort_table
from fitloom.sources.deliveries import ValidatedRecords, read_csv_delivery
from fitloom.sources.income import (
    FEATURES,
    HIGH,
    LOW,
    resolve_income_layouts,
    parse_income_delivery,
    read_income,
)
from fitloom.sources.tables import Source

# The tuned number of neighbours, and the values of k to sweep (odd, so votes cannot tie).
DEFAULT_K = 41
SWEPT_KS = tuple(range(1, 100, 2))
DEFAULT_RANGE = (0.0, 2.0)
"""Scaling range at which a numeric feature's full span adds the same Manhattan distance as one category mismatch."""
DISTANCE_METRICS = ("euclidean", "manhattan")

_RUN_METRIC_TYPES = {
    "n_scored": "bigint",
    "n_rejected": "bigint",
    "pos_pct": "double",
    "err_pct": "double",
}


@dataclass(frozen=True)
class IncomeClassifier:
    """A k-NN classifier holding the encoder and neighbour index fitted on a training set."""

    encoder: TableEncoder
    index: NeighbourIndex

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        k: int = DEFAULT_K,
        features: Sequence[str] = FEATURES,
        scale: Sequence[float] = DEFAULT_RANGE,
        approximate: bool = False,
    ) -> Self:
        """Scale numeric features to ``scale``, encode categorical features, and build an index for up to k neighbours."""
        encoder = _fit_encoder(train, features, scale)
        return cls(
            encoder,
            NeighbourIndex.build(
                _with_label(encoder.transform(train)), k, approximate=approximate
            ),
        )

    def search(
        self,
        df: DataFrame,
        distance_metrics: Sequence[Metric] = (MANHATTAN,),
        k: int | None = None,
        recall: float | None = None,
    ) -> Neighbours:
        """Encode the rows like the training rows, and find their neighbours under each metric."""
        return self.index.search(
            _with_label(self.encoder.transform(df)),
            distance_metrics,
            k=k,
            recall=recall,
        )

    def classify(self, df: DataFrame, k: int | None = None) -> DataFrame:
        """Add ``votes``, the ``predicted`` class (0 or 1) and, if ``df`` has a target column, ``label``."""
        return _classify_by_vote(self.search(df, k=k))


def predicted_target() -> Column:
    """Decode the ``predicted`` class into its income label, aliased as ``target``."""
    return decode_label(col("predicted") == 1, HIGH, LOW).alias("target")


def _fit_encoder(
    train: DataFrame, features: Sequence[str], scale: Sequence[float]
) -> TableEncoder:
    low, high = scale
    return fit_distance_encoder(
        train,
        infer_column_roles(train.select(*map(named, features)), exclude=()),
        low,
        high,
    )


def _with_label(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("label", encode_label(col("target"), HIGH))
        if "target" in df.columns
        else df
    )


def _classify_by_vote(neighbours: Neighbours) -> DataFrame:
    return majority_vote(neighbours).drop("numbers", "codes", "metric")


def _fit_and_classify(
    train: DataFrame, df: DataFrame, k: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Classify ``df`` like `IncomeClassifier`, but build the index and prepare the queries concurrently."""
    encoder = _fit_encoder(train, features, DEFAULT_RANGE)
    build_index = partial(
        NeighbourIndex.build, _with_label(encoder.transform(train)), k
    )
    index, queries = run_concurrently(
        train.sparkSession,
        build_index,
        lambda: Queries.of(_with_label(encoder.transform(df))),
    )
    return _classify_by_vote(index.search(queries))


def _compute_split_rates(scored_df: DataFrame, blind: Sequence[str] = ()) -> Report:
    rates = scored_df.groupBy("split").agg(
        metrics.error_pct(col("label"), col("predicted")),
        metrics.positive_pct(col("predicted")),
    )
    report = {}
    for split, err_pct, pos_pct in rates.collect():
        report |= {f"{split}_pos_pct": pos_pct} | (
            {} if split in blind else {f"{split}_err_pct": err_pct}
        )
    return report


def _sweep_k(
    model: IncomeClassifier,
    train: DataFrame,
    dev: DataFrame,
    ks: Sequence[int],
    distance_metrics: Sequence[Metric],
) -> DataFrame:
    rates = vote_rates(
        model.search(
            union_with_key("split", {"train": train, "dev": dev}), distance_metrics
        ),
        ks,
        by=["split"],
    )

    def pivot_measure(split: str, measure: str) -> Column:
        return F.max(when(col("split") == split, col(measure))).alias(
            f"{split}_{measure}"
        )

    pct_cols = (
        pivot_measure(split, measure)
        for split in ("train", "dev")
        for measure in ("err_pct", "pos_pct")
    )
    pivoted_df = rates.groupBy("metric", "k").agg(
        *pct_cols, pivot_measure("dev", "errors")
    )
    result_df = metrics.mark_best(pivoted_df, ["dev_errors", "k"], within=["metric"])
    return materialize(result_df.drop("dev_errors").sortWithinPartitions("metric", "k"))


def predict(
    spark: SparkSession,
    train: Source,
    dev: Source,
    test: Source,
    output: str,
    features: Sequence[str] = FEATURES,
    k: int = DEFAULT_K,
) -> JobResult:
    """Classify the test set, writing full rows to ``predicted`` and only id and target to ``submission``.

    The dev set is scored only for the report.
    """
    train_df, dev_df = (read_income(spark, source, features) for source in (train, dev))
    test_df = read_income(spark, test, features, labelled=False).drop("target")
    row_struct = struct(*map(named, test_df.columns)).alias("_row")
    splits = {
        "dev": dev_df.select("id", *features, "target"),
        "test": test_df.select("id", *features, row_struct),
    }
    scored_df = materialize(
        _fit_and_classify(train_df, union_with_key("split", splits), k, features)
    )
    predictions = scored_df.where(col("split") == "test").select(
        "_row.*", predicted_target()
    )
    report = _compute_split_rates(scored_df, blind=["test"])
    csv_outputs = {
        "predicted": predictions,
        "submission": predictions.select("id", "target"),
    }
    return JobResult(predictions, report, publish(output, report, csv=csv_outputs))


def predict_from_files(
    spark: SparkSession,
    train: str,
    dev: str,
    test: str,
    output: str,
    k: int = DEFAULT_K,
) -> JobResult:
    """Classify records from raw CSV files and write the same outputs as `predict`, along with run metrics.

    Each input is a file or a directory, and each file has its own header. Overlong records and those whose id, age or
    hours is not an integer are written to ``rejected``. Duplicate ids are allowed; among equidistant records with the
    same id, negatives rank first. The result table holds the dev and test metrics, read back from ``report.json``.
    """
    delivery = read_csv_delivery(spark, {"train": train, "dev": dev, "test": test})
    validated = ValidatedRecords(
        materialize(
            parse_income_delivery(
                delivery, materialize_with_stats(resolve_income_layouts(delivery))
            ).records
        )
    )
    split = col("split")
    is_rejected = col("reason").isNotNull()
    train_df = _with_label(validated.accepted.where(split == "train")).withColumn(
        "id", 2 * col("id") + col("label")
    )
    scored_df = materialize(
        _fit_and_classify(train_df, validated.accepted.where(split != "train"), k)
    )

    rates = _compute_split_rates(scored_df, blind=["test"])
    counts_df = validated.records.groupBy(split).agg(
        count_if(~is_rejected), count_if(is_rejected)
    )
    counts_by_split = {name: counts for name, *counts in counts_df.collect()}
    report = {}
    for name in ("dev", "test"):
        metric_values = (
            *counts_by_split.get(name, (0, 0)),
            rates.get(f"{name}_pos_pct"),
            rates.get(f"{name}_err_pct"),
        )
        report[name] = dict(zip(_RUN_METRIC_TYPES, metric_values))
    predictions = scored_df.where(split == "test").select(
        "id", *FEATURES, predicted_target()
    )
    csv_outputs = {
        "predicted": predictions,
        "submission": predictions.select("id", "target"),
    }
    rejected = validated.rejected.select(
        col("file_id").alias("file"), "reason", "raw_text"
    )
    saved_report = read_report(
        spark, publish(output, report, csv=csv_outputs, tables={"rejected": rejected})
    )
    schema = ", ".join(["split string", *map(" ".join, _RUN_METRIC_TYPES.items())])
    return JobResult(
        create_local_frame(
            spark,
            [(name, *stats.values()) for name, stats in saved_report.items()],
            schema,
        ),
        saved_report,
        output,
    )


def tune_and_predict(
    spark: SparkSession,
    train: Source,
    dev: Source,
    test: Source,
    output: str,
    ks: Sequence[int] = SWEPT_KS,
) -> JobResult:
    """Classify the test set using the k with the fewest dev errors, breaking ties by smallest k."""
    train_df = read_income(spark, train)
    dev_df = read_income(spark, dev)
    test_df = read_income(spark, test, labelled=False)
    model = IncomeClassifier.fit(train_df, max(ks))
    sweep_results = collect_report_rows(
        _sweep_k(model, train_df, dev_df, ks, [MANHATTAN]).drop("metric")
    )
    best_k = next(row["k"] for row in sweep_results if row["is_best"])
    predictions = model.classify(test_df, best_k).select(
        "id", predicted_target(), lit(best_k).alias("k")
    )
    report = {"sweep": sweep_results, "best_k": best_k}
    return JobResult(
        predictions,
        report,
        publish(output, report, csv={"submission": predictions.drop("k")}),
    )


def sweep(
    spark: SparkSession,
    train: Source,
    dev: Source,
    norms: Sequence[str] = DISTANCE_METRICS,
    scale: Sequence[float] = DEFAULT_RANGE,
    ks: Sequence[int] = SWEPT_KS,
    spot_check: int = 3,
) -> JobResult:
    """Compute train and dev error and positive rates for each distance metric and k, and flag the best k per metric.

    The report lists the first dev row's ``spot_check`` nearest neighbours, so distances can be verified manually.
    """
    distance_metrics = [Metric(norm) for norm in norms]
    train_df = read_income(spark, train)
    dev_df = read_income(spark, dev)
    model = IncomeClassifier.fit(train_df, max(*ks, spot_check), scale=scale)

    def build_report() -> Report:
        width = model.encoder.width
        report = {
            "width": width,
            "train_shape": [train_df.count(), width],
            "dev_shape": [dev_df.count(), width],
        }
        if spot_check:
            neighbours = model.search(
                dev_df.orderBy("id").limit(1), distance_metrics, spot_check
            )
            pairs = neighbours.pairs().select(
                "metric", "place", "neighbour_id", "distance"
            )
            report["first_dev_row_nearest"] = collect_report_rows(pairs)
        return report

    return JobResult(
        *run_concurrently(
            spark,
            lambda: _sweep_k(model, train_df, dev_df, ks, distance_metrics),
            build_report,
        )
    )


def audit_groups(
    spark: SparkSession,
    train: Source,
    dev: Source,
    attributes: Sequence[str] = ("sex", "race"),
    k: int = DEFAULT_K,
    output: str | None = None,
) -> JobResult:
    """Audit the model for bias by comparing actual and predicted positive rates for each group in the dev set.

    All groups are written as CSV (``groups``), rounded to two decimals and sorted by attribute, then descending size.
    If ``output`` is not set, they are written to the shared scratch directory.
    """
    train_df, dev_df = run_concurrently(
        spark,
        lambda: read_income(spark, train),
        lambda: read_income(spark, dev, [*FEATURES, *attributes]),
    )
    predictions = _fit_and_classify(
        train_df, union_with_key("split", {"train": train_df, "dev": dev_df}), k
    )
    scored_df = materialize(
        predictions.select("split", "label", "predicted", *map(named, attributes))
    )
    rates = metrics.group_rates(
        scored_df.where(col("split") == "dev"),
        attributes,
        col("label"),
        col("predicted"),
    )
    groups, report = run_concurrently(
        spark,
        lambda: materialize_with_stats(rates),
        lambda: _compute_split_rates(scored_df),
    )
    rounded_cols = {
        name: round_half_even(col(name), 2)
        for name in ("actual_pos_pct", "predicted_pos_pct")
    }
    csv_outputs = {
        "groups": sort_table(
            groups, ["attribute", desc("n_rows"), "group_value"]
        ).withColumns(rounded_cols)
    }
    return JobResult(
        groups.frame,
        report,
        publish(output or scratch_path(spark, "audit"), report, csv=csv_outputs),
    )


def ablate_features(
    spark: SparkSession, train: Source, dev: Source, k: int = DEFAULT_K
) -> JobResult:
    """Measure each feature's effect on dev error by leave-one-out ablation against an all-features baseline."""
    train_df = read_income(spark, train)
    dev_df = read_income(spark, dev)
    model = IncomeClassifier.fit(train_df, k)
    numeric = model.encoder.numeric
    categorical = model.encoder.one_hot.columns
    ablations = [
        Metric("manhattan", "none"),
        *(
            Metric("manhattan", column.name, skipped_numbers=(i,))
            for i, column in enumerate(numeric)
        ),
        *(
            Metric("manhattan", column.name, skipped_codes=(i,))
            for i, column in enumerate(categorical)
        ),
    ]
    rates = vote_rates(model.search(dev_df, ablations), [k]).select(
        "metric", "errors", "err_pct", "pos_pct"
    )
    return JobResult(rates.toDF("dropped", "dev_errors", "dev_err_pct", "dev_pos_pct"))


def tune_vote_threshold(
    spark: SparkSession, train: Source, dev: Source, k: int = DEFAULT_K
) -> JobResult:
    """Tune the decision threshold on the dev set, treating the fraction of positive votes as a probability."""
    train_df = read_income(spark, train)
    dev_df = read_income(spark, dev)
    scored_df = IncomeClassifier.fit(train_df, k).classify(dev_df)
    return JobResult(metrics.threshold_sweep(scored_df, col("label"), col("votes") / k))


def list_neighbours(
    spark: SparkSession,
    train: Source,
    queries: Source,
    k: int = 3,
    norms: Sequence[str] = ("manhattan", "euclidean"),
) -> JobResult:
    """List each query's nearest training rows under each metric, with the distance under every metric."""
    distance_metrics = [Metric(norm) for norm in norms]
    train_df = read_income(spark, train)
    query_df = read_income(spark, queries, labelled=False)
    model = IncomeClassifier.fit(train_df, k)
    pairs = (
        model.search(query_df, distance_metrics)
        .pairs()
        .select("id", "numbers", "codes", "metric", "place", "neighbour_id")
    )
    distances = pair_distances(materialize(pairs), model.index.rows, distance_metrics)
    return JobResult(distances.select("id", "metric", "place", "neighbour_id", *norms))


def predict_approximately(
    spark: SparkSession,
    train: Source,
    test: Source,
    k: int = DEFAULT_K,
    recall: float = 0.97,
) -> JobResult:
    """Classify the test set with approximate k-NN, searching the closest index regions to reach roughly ``recall``."""
    train_df = read_income(spark, train)
    test_df = read_income(spark, test, labelled=False)
    neighbours = IncomeClassifier.fit(train_df, k, approximate=True).search(
        test_df, recall=recall
    )
    return JobResult(
        majority_vote(neighbours, "neighbour_ids").select(
            "id", "neighbour_ids", "votes", predicted_target()
        )
    )


def encode_for_distance(
    spark: SparkSession,
    train: Source,
    dev: Source,
    test: Source,
    scale: Sequence[float] = DEFAULT_RANGE,
) -> JobResult:
    """Encode all three splits as scaled numeric features and category ``indices``, fitting on the training set."""
    train_df = read_income(spark, train)
    splits = {
        "train": train_df.distinct(),
        "dev": read_income(spark, dev),
        "test": read_income(spark, test, labelled=False),
    }
    encoder = _fit_encoder(train_df, FEATURES, scale)
    scaled_cols = (
        column.scaled().alias(f"{column.name}_scaled") for column in encoder.numeric
    )
    encoded_df = encoder.transform(union_with_key("split", splits))
    return JobResult(
        encoded_df.select(
            "split",
            "id",
            *scaled_cols,
            array_remove("codes", UNSEEN_CODE).alias("indices"),
        )
    )


def encode_one_hot(spark: SparkSession, train: Source, output: str) -> JobResult:
    """One-hot encode all features as strings, write active indices to ``encoded``, and return the feature mapping.

    Fails unless the encoded width equals the sum of the column cardinalities.
    """
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in FEATURES
    )
    train_df = read_income(spark, train, labelled=False).select("id", *string_cols)
    encoder, stats = run_concurrently(
        spark,
        lambda: fit_categorical_encoder(train_df, FEATURES, missing=""),
        lambda: cardinalities(train_df, FEATURES).first(),
    )
    n_rows, n_distinct = (stats.n_rows, stats.width) if stats else (0, 0)
    if encoder.width != n_distinct:
        raise ValueError(
            f"The encoding is {encoder.width} wide, but the columns have {n_distinct} distinct values."
        )
    report = {"train_shape": [n_rows, encoder.width]}
    encoded_df = encoder.transform(train_df).select(
        "id", col("codes").alias("positions")
    )
    result_df = encoder.features(prefixed=False).select(
        "feature_index", "column_name", "category", "feature", "n_rows"
    )
    return JobResult(
        result_df, report, publish(output, report, tables={"encoded": encoded_df})
    )
