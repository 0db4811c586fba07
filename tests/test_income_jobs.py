import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from fitloom.jobs import embeddings, income
from fitloom.plans.checkpoints import BROADCAST_LIMIT_SETTING
from fitloom.plans.partitioning import create_local_frame
from fitloom.queries import embeddings as embedding_queries
from fitloom.queries import income as income_queries
from fitloom.queries.folders import split_paths, table_path
from fitloom.sources.income import FEATURES, INCOME_TYPES
from tests.support import assert_rows, read_csv_folder, read_rows


@pytest.fixture(scope="module")
def tables(tiny):
    return split_paths(tiny, "income", "train", "dev", "test")


@pytest.fixture(scope="module")
def swept(spark, tables):
    return income.sweep(spark, *tables[:2])


def get_rates_at_k(sweep_result, k):
    return sweep_result.table.where(f"metric = 'manhattan' and k = {k}").first()


def test_predict_writes_predictions_submission_and_report(
    spark, tables, swept, tmp_path
):
    result = income.predict(spark, *tables, str(tmp_path), k=5)
    targets = {str(row.id): row.target for row in result.table.collect()}
    predicted_pdf, submission_pdf = (
        read_csv_folder(f"{result.path}/{name}") for name in ("predicted", "submission")
    )
    assert (list(predicted_pdf.columns), list(submission_pdf.columns)) == (
        list(INCOME_TYPES),
        ["id", "target"],
    )
    assert (
        dict(zip(predicted_pdf.id, predicted_pdf.target))
        == dict(submission_pdf.values)
        == targets
    )

    rates = get_rates_at_k(swept, 5)
    expected = {
        "dev_err_pct": rates.dev_err_pct,
        "dev_pos_pct": rates.dev_pos_pct,
        "test_pos_pct": 100 * (submission_pdf.target == ">50K").mean(),
    }
    assert result.report == pytest.approx(expected)
    assert json.loads(Path(result.path, "report.json").read_text()) == result.report


def test_predict_from_files_overwrites_previous_report_and_predictions(spark, tmp_path):
    # Synthetic records: one id with conflicting targets, extra or missing fields, blank lines and an invalid age.
    files = {
        "train": 'id,age,hours,sex,target\n1,30,40, "m,\nx",>50K\n1,30,40, "m,\nx",<=50K\n2,60,40,f,>50K\n3,x,40,f,?\n',
        "dev": "target, sex, hours, age, id\n>50K, f, 40, 59, 7\n\n>50K, g, 40, 31, 7\n>50K, f, 40, 59, 8, more\n \n",
        "test": 'id,age,hours,sex\n5,60,40\n6,30,40,"m,\nx"\n \n',
        "nothing": "id,age,hours\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    train_path, dev_path, test_path, empty_path, output_dir = (
        str(tmp_path / name) for name in (*files, "output")
    )

    first_run = income.predict_from_files(
        spark, train_path, dev_path, test_path, output_dir, k=1
    )
    assert_rows(
        first_run.table, [("dev", 2, 2, 50.0, 50.0), ("test", 2, 1, 50.0, None)]
    )
    predicted_pdf = read_csv_folder(f"{output_dir}/predicted")
    assert list(predicted_pdf.columns) == list(INCOME_TYPES)
    assert sorted(predicted_pdf[["id", "sex", "target"]].values.tolist()) == [
        ["5", "", ">50K"],
        ["6", "m,\nx", "<=50K"],
    ]

    second_run = income.predict_from_files(
        spark, train_path, dev_path, empty_path, output_dir, k=1
    )
    assert_rows(second_run.table.where("split = 'test'"), [("test", 0, 0, None, None)])
    assert json.loads(Path(output_dir, "report.json").read_text()) == second_run.report
    assert len(read_csv_folder(f"{output_dir}/submission")) == 0
    with pytest.raises(ValueError, match="41 neighbours"):
        income.predict_from_files(spark, train_path, dev_path, test_path, output_dir)


def test_predictions_are_independent_of_input_format_and_feature_order(
    spark, tables, tmp_path
):
    csv_paths = [str(tmp_path / f"{i}.csv") for i in range(3)]
    for parquet_path, csv_path in zip(tables, csv_paths):
        pd.read_parquet(parquet_path).iloc[::-1, ::-1].to_csv(csv_path, index=False)
    csv_result_df = income.predict(
        spark, *csv_paths, str(tmp_path / "out"), features=FEATURES[::-1], k=3
    ).table
    parquet_result_df = income.predict(spark, *tables, str(tmp_path / "out"), k=3).table
    assert_rows(
        csv_result_df.select("id", "target"),
        parquet_result_df.select("id", "target").collect(),
    )


@pytest.mark.parametrize("features", [["age"], ["sex", "edu"]])
def test_only_selected_features_are_required(spark, tables, tmp_path, features):
    pruned_dfs = [
        spark.read.parquet(path).drop(*set(FEATURES) - set(features)) for path in tables
    ]
    assert (
        income.predict(spark, *pruned_dfs, str(tmp_path), features).table.count()
        == pruned_dfs[2].count()
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        income.predict(spark, *pruned_dfs, str(tmp_path))


def test_rejects_too_few_training_rows_and_unknown_metrics(spark, tables):
    small_train_df = spark.read.parquet(tables[0]).limit(98)
    with pytest.raises(ValueError, match="99 neighbours"):
        income.sweep(spark, small_train_df, tables[1])
    with pytest.raises(ValueError, match="cosine"):
        income.list_neighbours(spark, *tables[:2], norms=["cosine"])


def test_sweep_reports_shapes_and_neighbours_of_first_dev_row(spark, tiny, swept):
    train, dev = (read_rows(tiny, f"income_{split}") for split in ("train", "dev"))
    n_features = 2 + len(
        {
            (name, row[name] or "")
            for row in train
            for name in FEATURES
            if INCOME_TYPES[name] == "string"
        }
    )
    assert (swept.report["train_shape"], swept.report["dev_shape"]) == (
        [len(train), n_features],
        [len(dev), n_features],
    )
    neighbours_df = income_queries.nearest_neighbours(spark, tiny).where(
        f"id = {min(row['id'] for row in dev)}"
    )
    reported = [
        (row["metric"], row["place"], row["neighbour_id"])
        for row in swept.report["first_dev_row_nearest"]
    ]
    assert_rows(neighbours_df.select("metric", "place", "neighbour_id"), reported)


def test_tuning_reports_every_k_and_writes_predictions_for_best_k(
    spark, tables, tmp_path
):
    result = income.tune_and_predict(spark, *tables, str(tmp_path))
    assert [row["k"] for row in result.report["sweep"]] == list(range(1, 100, 2))
    submission_pdf = read_csv_folder(f"{result.path}/submission")
    assert_rows(
        result.table,
        [
            (int(row_id), target, result.report["best_k"])
            for row_id, target in submission_pdf.values
        ],
    )


def test_audit_reports_overall_rates_and_rounded_group_rates_sorted_by_size(
    spark, tables, swept
):
    audit = income.audit_groups(spark, *tables[:2], attributes=["edu", "hours"], k=7)
    rate_names = ["train_err_pct", "train_pos_pct", "dev_err_pct", "dev_pos_pct"]
    assert [audit.report[name] for name in rate_names] == pytest.approx(
        [get_rates_at_k(swept, 7)[name] for name in rate_names]
    )
    groups_pdf = read_csv_folder(f"{audit.path}/groups")
    for attribute_pdf in (
        groups_pdf[groups_pdf.attribute == name] for name in ("edu", "hours")
    ):
        sizes = list(map(int, attribute_pdf.n_rows))
        assert (
            sizes == sorted(sizes, reverse=True)
            and sum(sizes) == swept.report["dev_shape"][0]
        )
        assert all(
            rate == round(rate, 2) for rate in map(float, attribute_pdf.actual_pos_pct)
        )


def test_audit_writes_all_groups_for_high_cardinality_attribute(
    spark, tables, tmp_path
):
    replicated_df = (
        spark.read.parquet(tables[1])
        .limit(1)
        .withColumn("id", explode(sequence(lit(1), lit(2000))))
    )
    dev_df = replicated_df.withColumn("village", col("id") % 1500)
    income.audit_groups(
        spark, tables[0], dev_df, ["village", "sex"], k=3, output=str(tmp_path)
    )
    sizes = (
        read_csv_folder(f"{tmp_path}/groups")
        .astype({"n_rows": int})
        .groupby("attribute")
        .n_rows
    )
    assert sizes.agg(["size", "sum"]).values.tolist() == [[1, 2000], [1500, 2000]]


def test_approx_income_neighbours_meet_recall_threshold(spark, small):
    train_path, test_path = split_paths(small, "income", "train", "test")
    exact_df = income.list_neighbours(
        spark, train_path, test_path, k=41, norms=["manhattan"]
    ).table
    exact_pairs = {(row.id, row.neighbour_id) for row in exact_df.collect()}
    positive_ids = {
        row["id"] for row in read_rows(small, "income_train") if row["target"] == ">50K"
    }
    rows = income_queries.approx_knn(spark, small).collect()
    assert len(rows) == len(read_rows(small, "income_test"))
    for row in rows:
        assert len(row.neighbour_ids) == 41 and row.votes == sum(
            neighbour_id in positive_ids for neighbour_id in row.neighbour_ids
        )
        assert row.target == (">50K" if row.votes >= 21 else "<=50K")
    assert sum(
        (row.id, neighbour_id) in exact_pairs
        for row in rows
        for neighbour_id in row.neighbour_ids
    ) >= 0.9 * 41 * len(rows)


@pytest.mark.parametrize("folder", ["small", "rough"])
def test_approx_vector_neighbours_meet_distance_based_recall_threshold(
    spark, request, folder
):
    path = request.getfixturevalue(folder)
    kth_neighbour_df = embedding_queries.nearest_neighbours(spark, path).where(
        "metric = 'euclidean' and place = 3"
    )
    max_distances = {
        row.vec_id: row.distance + 1e-9 for row in kth_neighbour_df.collect()
    }
    rows = embedding_queries.approx_neighbours(spark, path).collect()
    assert len(
        {
            (row.vec_id, row.neighbour_id)
            for row in rows
            if row.vec_id != row.neighbour_id
        }
    ) == 3 * len(max_distances)
    assert sum(row.distance <= max_distances[row.vec_id] for row in rows) >= 0.8 * len(
        rows
    )


def test_approx_search_reaches_90_percent_recall_on_unclustered_vectors(
    spark, tmp_path
):
    vectors = np.random.default_rng(5).normal(size=(1500, 32))
    vectors_df = create_local_frame(
        spark,
        list(enumerate(vectors)),
        "vec_id long, embedding array<double>, label int",
    )
    vectors_df.write.parquet(table_path(str(tmp_path), "embeddings"))
    kth_distances = [
        np.partition(np.linalg.norm(vectors - query, axis=1), 3)[3] for query in vectors
    ]
    rows = embedding_queries.approx_neighbours(spark, str(tmp_path)).collect()
    assert sum(
        row.distance <= kth_distances[row.vec_id] + 1e-9 for row in rows
    ) >= 0.9 * 3 * len(vectors)


def test_approx_search_compares_smaller_fraction_of_pairs_as_input_grows(spark):
    compared_fractions = []
    for count in (500, 4000):
        vectors = np.random.default_rng(count).normal(size=(count, 32))
        vectors_df = create_local_frame(
            spark,
            list(enumerate(vectors)),
            "vec_id long, embedding array<double>, label int",
        )
        result = embeddings.list_neighbours(
            spark, vectors_df, norms=["euclidean"], recall=0.85
        )
        kth_distances = [
            np.partition(np.linalg.norm(vectors - query, axis=1), 3)[3]
            for query in vectors
        ]
        assert (
            sum(
                row.distance <= kth_distances[row.vec_id] + 1e-9
                for row in result.table.collect()
            )
            >= 0.8 * 3 * count
        )
        compared_fractions.append(result.report["euclidean"]["compared_share"])
    assert compared_fractions[1] < compared_fractions[0] / 2 < 1 / 4


@pytest.mark.parametrize(
    "clustered", [False, True], ids=["spread evenly", "clustered with a hot vector"]
)
def test_approx_search_reaches_90_percent_recall_comparing_under_half_of_pairs(
    spark, configure, medium, clustered
):
    vectors = np.array([row["embedding"] for row in read_rows(medium, "embeddings")])
    if clustered:
        configure(BROADCAST_LIMIT_SETTING, 100_000)
        vectors = (vectors + 3 * vectors[np.arange(len(vectors)) % 4]) * (
            np.arange(len(vectors)) % 3 > 0
        )[:, None]
    vectors_df = create_local_frame(
        spark,
        list(enumerate(vectors)),
        "vec_id long, embedding array<double>, label int",
    )
    result = embeddings.list_neighbours(
        spark, vectors_df, norms=["euclidean"], recall=0.9
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - query, axis=1), 3)[3] for query in vectors
    ]
    recall = sum(
        row.distance <= kth_distances[row.vec_id] + 1e-9
        for row in result.table.collect()
    ) / (3 * len(vectors))
    report = result.report["euclidean"]
    assert recall >= 0.9 and report["compared_share"] + report["trial_share"] < 0.5


@pytest.mark.parametrize("recall", [None, 0.9])
@pytest.mark.parametrize(("vectors", "pairs"), [(0, 0), (1, 0), (3, 12)])
def test_small_input_returns_all_other_vectors_as_neighbours(
    spark, tiny, vectors, pairs, recall
):
    vectors_df = spark.read.parquet(table_path(tiny, "embeddings")).limit(vectors)
    assert (
        embeddings.list_neighbours(spark, vectors_df, recall=recall).table.count()
        == pairs
    )


def test_classify_requires_k_neighbours_excluding_self(spark, tiny):
    with pytest.raises(ValueError, match="training rows"):
        embeddings.classify(
            spark, spark.read.parquet(table_path(tiny, "embeddings")).limit(41)
        )
