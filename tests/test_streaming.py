"""Test that streaming results match a single batch run, even after a post-commit crash and restart."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, xxhash64
from fitloom.queries import deliveries_sql, streams, streams_sql
from fitloom.queries.folders import table_path
from fitloom.sources.houses import read_houses, read_unlabelled_houses
from fitloom.sources.versions import Folder
from fitloom.streaming import houses, income, reviews
from fitloom.streaming.runtime import ChangeLog, MicroBatchConfig, StreamTables
from tests import by_hand
from tests.support import assert_matches_sql, assert_rows, read_rows


@pytest.fixture
def interrupted(rough, tmp_path, monkeypatch):
    """Stream a table in random order as three files, crashing and restarting the job after the second commits."""
    input_dir = tmp_path / "arrivals"
    original_start = MicroBatchConfig.start

    def start_and_crash(config, stream, on_batch, *options):
        def commit_and_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

        return original_start(config, stream, commit_and_crash, *options)

    def run(job, table):
        rows = pq.read_table(table_path(rough, table))
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        start_job = partial(
            job,
            arrivals=str(input_dir),
            output=str(tmp_path / "out"),
            pace=MicroBatchConfig(files_per_batch=1),
        )
        input_dir.mkdir()
        for file_index in (0, 1):
            pq.write_table(
                rows.take(shuffled_indices[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(MicroBatchConfig, "start", start_and_crash)
            start_job().finish()
        pq.write_table(rows.take(shuffled_indices[2::3]), input_dir / "2.parquet")
        return start_job().finish()

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (income.score, "income_test", streams_sql.INCOME_SCORING),
        (income.monitor_groups, "income_dev", streams_sql.INCOME_GROUP_MONITOR),
    ],
    ids=["scoring", "monitor"],
)
def test_income_classification(spark, rough, interrupted, job, table, sql):
    assert_matches_sql(
        interrupted(partial(job, spark, table_path(rough, "income_train")), table),
        sql,
        rough,
    )


def test_records_are_buffered_until_header_arrives_without_data_loss(
    spark, rough, interrupted, tmp_path
):
    assert_matches_sql(
        interrupted(partial(income.merge_deliveries, spark), "income_csv"),
        streams_sql.INCOME_DELIVERY_MERGE,
        rough,
    )
    output = str(tmp_path / "out")
    assert not income.PENDING.changes(spark, output).where("batch_id = 0").isEmpty()
    assert income.read_pending_records(spark, output).isEmpty()
    rejected_sql = f"""
        SELECT file_id, record_no FROM income_csv WHERE record_no > 0 AND raw_text <> ''
        EXCEPT SELECT file_id, record_no FROM ({deliveries_sql.INCOME_RECORDS})"""
    assert_matches_sql(
        income.REJECTED.read(spark, output).select("file_id", "record_no"),
        rejected_sql,
        rough,
    )


def test_pending_records_are_recovered_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    # Synthetic records. The header of file 2 arrives late, in the same batch as an older delivery of the same id.
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    original_append = ChangeLog.append
    input_dir.mkdir()

    def write_input(name, *records):
        rows = [
            {
                "file_id": file_id,
                "record_no": record_no,
                "split": "dev",
                "raw_text": text,
            }
            for file_id, record_no, text in records
        ]
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"{name}.parquet")

    def run_merge():
        return (
            income.merge_deliveries(spark, str(input_dir), output)
            .finish()
            .select("id", "file_id", "age")
        )

    def append_or_crash(change_log, *args):
        if change_log is income.CURRENT:
            raise RuntimeError("made-up crash")
        original_append(change_log, *args)

    write_input("first", (2, 1, "7,31,40"), (2, 2, "8,old,40"))
    assert_rows(run_merge(), [])
    assert_rows(
        income.read_pending_records(spark, output).select("record_no"), [(1,), (2,)]
    )
    write_input(
        "second", (2, 0, "id,age,hours"), (1, 0, "age,id,hours"), (1, 1, "30,7,40")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(ChangeLog, "append", append_or_crash)
        run_merge()
    assert_rows(run_merge(), [(7, 2, 31)])
    assert_rows(
        income.REJECTED.read(spark, output),
        [(2, 2, "age is not a whole number", "8,old,40")],
    )
    assert income.read_pending_records(spark, output).isEmpty()


def test_scaling_statistics(spark, rough, interrupted):
    assert_matches_sql(
        interrupted(partial(houses.track_scaling, spark), "house_train"),
        streams_sql.HOUSE_SCALING_STATISTICS,
        rough,
    )


def test_vocabulary(spark, rough, interrupted):
    assert_matches_sql(
        interrupted(partial(reviews.track_vocabulary, spark), "review_train"),
        streams_sql.REVIEW_VOCABULARY,
        rough,
    )


def test_vocabulary_batch_writes_only_changed_tokens(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for row_count in (5000, 100):
        sentences_df = spark.range(row_count).withColumn(
            "sentence", format_string("the w%d the", "id")
        )
        sentences_df.write.mode("append").parquet(input_dir)
        vocab_df = reviews.track_vocabulary(spark, input_dir, output).finish()
    changed_rows = [
        ("the", 10_200, 5100, True),
        *((f"w{i}", 2, 2, True) for i in range(100)),
    ]
    assert_rows(
        reviews.VOCABULARY.changes(spark, output)
        .where("batch_id = 1")
        .drop("batch_id"),
        changed_rows,
    )
    assert_rows(
        vocab_df, [*changed_rows, *((f"w{i}", 1, 1, False) for i in range(100, 5000))]
    )


def test_single_online_learning_batch_matches_one_epoch(spark, rough):
    hashed_df = spark.read.parquet(table_path(rough, "review_train")).withColumn(
        "hash", xxhash64("id")
    )
    train_rows = hashed_df.toArrow().to_pylist()
    (model,) = by_hand.train_perceptron(train_rows, 1, 8)
    expected = [
        (row["id"], float(model.score(row["sentence"])), len(train_rows))
        for row in read_rows(rough, "review_dev")
    ]
    assert_rows(
        streams.review_online_perceptron(spark, rough).drop("prediction"), expected
    )


def test_failed_batch_leaves_tables_unchanged(spark, tmp_path, monkeypatch):
    tables = StreamTables(spark, str(tmp_path))

    def update_tables(commit):
        df = spark.range(1 if commit.previous else 50).withColumn("n", lit(1))
        commit.replace(
            "counts",
            commit.with_earlier("counts", df).groupBy("id").agg(F.sum("n").alias("n")),
        )
        commit.append("log", df)

    for batch_id in (0, 1, 1, 2):
        with pytest.raises(ZeroDivisionError):
            tables.commit(batch_id + 1, lambda commit: (update_tables(commit), 1 / 0))
        tables.commit(batch_id, update_tables)

    opened_files = set()
    original_read_json = Folder.read_json
    reader = StreamTables(spark, str(tmp_path))
    monkeypatch.setattr(
        Folder,
        "read_json",
        lambda folder, name: opened_files.add(name) or original_read_json(folder, name),
    )
    assert_rows(reader.read("counts"), [(0, 3), *((key, 1) for key in range(1, 50))])
    assert reader.read("log").count() == 52 and len(opened_files) == 1


def test_stream_with_trigger_interval_updates_table_incrementally(spark, tmp_path):
    def write_input(sentence):
        input_df = spark.createDataFrame([(1, sentence)], "id long, sentence string")
        input_df.write.mode("append").parquet(str(tmp_path / "in"))

    write_input("a b")
    job = reviews.track_vocabulary(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        pace=MicroBatchConfig("100 milliseconds"),
    )
    try:
        job.query.processAllAvailable()
        assert_rows(job.table(), [("a", 1, 1, False), ("b", 1, 1, False)])
        write_input("a a")
        job.query.processAllAvailable()
        assert_rows(job.table(), [("a", 3, 2, True), ("b", 1, 1, False)])
    finally:
        job.query.stop()
