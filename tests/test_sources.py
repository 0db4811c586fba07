import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from fitloom.jobs.results import publish, read_report
from fitloom.sources import houses
from fitloom.sources.csv_files import read_csv, read_records, write_csv
from fitloom.sources.embeddings import read_embeddings
from fitloom.sources.income import read_income
from fitloom.sources.reviews import read_reviews
from fitloom.sources.tables import (
    CSV_MULTI_LINE_SETTING,
    CSV_SEPARATOR_SETTING,
    infer_types,
    open_source,
)
from fitloom.sources.versions import Folder, VersionStore
from tests.support import assert_rows, read_csv_folder

INCOME_HEADER = (
    "id, age, sector, edu, marriage, occupation, race, sex, hours, country, target\n"
)


def write_csv_file(folder, content, name="rows.csv"):
    (folder / name).write_text(content, newline="")
    return str(folder / name)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic values covering every character that CSV treats specially.
    texts = [
        "a,b",
        '"',
        '""',
        'a "b" c',
        "\\",
        'end\\"',
        " padded ",
        "\r",
        "a\r\nb",
        "a\nb\n",
        "\t",
        "NA",
        "null",
        "#1",
    ]
    texts += ["\x00", "\ufeff😀", "\x85\u2028", "x" * 200_000, ""]
    rows = [(str(i), text, text) for i, text in enumerate(texts)]
    write_csv(
        spark.createDataFrame(
            [*rows, ("null", None, None)], "id string, a string, b string"
        ),
        str(tmp_path / "out"),
    )
    rows.append(("null", "", ""))
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), multi_line=True, line_end="\n"), rows
    )

    csv.field_size_limit(1 << 20)
    parsed_rows = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="") as file:
            header, *records = map(tuple, csv.reader(file))
        assert header == ("id", "a", "b")
        parsed_rows += records
    assert sorted(parsed_rows) == sorted(rows)


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(Py4JJavaError, match="header"):
        open_source(spark, str(tmp_path)).collect()


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, configure):
    configure(CSV_SEPARATOR_SETTING, ";")
    configure("spark.sql.files.maxPartitionBytes", 100)
    df = open_source(spark, write_csv_file(tmp_path, "a;b\n" + "1,5;x\n" * 50))
    assert df.rdd.getNumPartitions() > 1
    assert_rows(df, [("1,5", "x")] * 50)


def test_only_multiline_files_are_read_in_a_single_partition(
    spark, either_plan, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    records_by_file = {
        "plain 1%.csv": [f'{i},"a,""b"""' for i in range(60)],
        "broken 2%.csv": ['7,"two\nlines"'] * 60,
    }
    for name, records in records_by_file.items():
        write_csv_file(tmp_path, "\n".join(["id,text", *records]), name)
    df = read_csv(spark, str(tmp_path), multi_line=None).withColumn(
        "task", spark_partition_id()
    )
    partition_stats_df = df.groupBy("text").agg(count("*"), count_distinct("task") > 1)
    assert_rows(partition_stats_df, [('a,"b"', 60, True), ("two\nlines", 60, False)])

    records_pdf = read_records(spark, str(tmp_path)).toPandas()
    for name, records in records_by_file.items():
        pdf = records_pdf[records_pdf.file.str.contains(f"/{name[:5]}")].sort_values(
            "record_no"
        )
        assert (
            list(pdf.raw_text) == ["id,text", *records]
            and pdf.record_no.is_unique
            and pdf.record_no.min() == 0
        )


@pytest.mark.parametrize(
    ("read", "content"),
    [
        (read_reviews, "id,sentence,target\n1,good, really good,+\n"),
        (read_reviews, 'id,sentence,target\n\n1,"two\nlines",+,'),
        (
            read_income,
            INCOME_HEADER + "1, 30, a, a, a, a, a, a, 40, Korea, South, >50K\n",
        ),
        (houses.read_houses, "Id,District,SalePrice\n1,Old Town,1,710\n"),
    ],
)
def test_record_with_extra_fields_fails_despite_column_pruning(
    spark, tmp_path, read, content
):
    with pytest.raises(
        SparkRuntimeException, match="rows.csv has more fields than the header"
    ):
        read(spark, write_csv_file(tmp_path, content)).select("id").collect()


def test_record_with_missing_fields_is_padded(spark, tmp_path):
    assert_rows(
        read_reviews(
            spark, write_csv_file(tmp_path, 'id,sentence,target\n1,"a,b,c,d"\n')
        ),
        [(1, "a,b,c,d", "")],
    )


def test_read_houses_rejects_multiline_fields_unless_enabled(
    spark, tmp_path, configure
):
    path = write_csv_file(tmp_path, 'Id,SalePrice,District\n1,100,"Old\nTown"\n')
    with pytest.raises(SparkRuntimeException, match="unclosed quote"):
        houses.read_houses(spark, path).collect()
    configure(CSV_MULTI_LINE_SETTING, True)
    assert_rows(houses.read_houses(spark, path), [(1, 100.0, "Old\nTown")])


@pytest.mark.parametrize(
    ("line_end", "last"), [("\n", "\n"), ("\r\n", "\r\n"), ("\n", "")]
)
def test_read_records_preserves_raw_text(spark, tmp_path, line_end, last):
    records = [
        "a,B",
        ' 1 ,"x\r\n""y"",z" ',
        "",
        "é" * 9000 + ",,,",
        "alone",
        '"one,field"',
        "",
        "",
        ",",
        "\\,#end",
    ]
    rows = (
        read_records(spark, write_csv_file(tmp_path, line_end.join(records) + last))
        .orderBy("record_no")
        .collect()
    )
    assert [row.raw_text for row in rows] == list(filter(None, records)) and rows[
        0
    ].record_no == 0


def test_publish_replaces_and_archives_previous_output(spark, tmp_path):
    for row_count in (3, 2):
        assert publish(str(tmp_path), {}, csv={"ids": spark.range(row_count)}) == str(
            tmp_path
        )
    assert len(read_csv_folder(f"{tmp_path}/ids")) == 2
    assert len(read_csv_folder(f"{tmp_path}/runs/v00000002/replaced/ids")) == 3
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError, match="notes"):
        publish(str(tmp_path), {}, csv={"notes": spark.range(1)})


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_interrupted_publish_leaves_no_report_until_rerun(
    spark, tmp_path, monkeypatch, moves
):
    output = str(tmp_path)
    original_move = Folder.move
    allowed_moves = iter(range(moves))
    publish(output, {"rows": 3}, csv={"ids": spark.range(3)})

    def move_or_crash(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_crash)
        publish(output, {"rows": 2}, csv={"ids": spark.range(2)})
    with pytest.raises(FileNotFoundError):
        read_report(spark, output)
    publish(output, {"rows": 1}, csv={"ids": spark.range(1)})
    assert (
        read_report(spark, output)
        == {"rows": len(read_csv_folder(f"{output}/ids"))}
        == {"rows": 1}
    )


def test_open_source_reads_catalog_table(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert open_source(spark, "table:three_rows").count() == 3


def test_infers_narrowest_compatible_column_types(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path, "whole,gappy,real,odd,empty,a.b\n1,1,1.5,1,NA,1\n2,NA,2,1d,,2\n"
        ),
    )
    expected = ["bigint", "double", "double", "string", "double", "bigint"]
    assert infer_types(df, df.columns) == dict(zip(df.columns, expected))


def test_read_income_preserves_text_after_leading_spaces(spark, tmp_path):
    path = write_csv_file(
        tmp_path, INCOME_HEADER + '1, 30, NA, ?, , " a, b", r , f, 40, None, >50K\n'
    )
    assert_rows(
        read_income(spark, path),
        [(1, 30, "NA", "?", "", " a, b", "r ", "f", 40, "None", ">50K")],
    )


def test_read_income_rejects_invalid_input(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns.*hours"):
        read_income(
            spark, write_csv_file(tmp_path, INCOME_HEADER.replace("hours", "time"))
        )
    with pytest.raises(SparkRuntimeException, match="no usable age"):
        read_income(
            spark,
            write_csv_file(
                tmp_path, INCOME_HEADER + "1, old, a, a, a, a, a, a, 40, a, >50K\n"
            ),
        ).collect()


def test_house_files_are_cast_to_training_schema(spark, tmp_path):
    content = "Id,MSSubClass,GrLivArea,Porch,Street,SalePrice\r\n1,20,65 ft,3,Pave,100\r\n2,120.0,900,4,None,200\r\n"
    train_df = houses.read_houses(spark, write_csv_file(tmp_path, content, "train.csv"))
    assert_rows(
        train_df, [(1, 20, None, 3.0, "Pave", 100.0), (2, 120, 900.0, 4.0, None, 200.0)]
    )
    test_path = write_csv_file(
        tmp_path, "Street,Porch,GrLivArea,MSSubClass,Id\n7,wide,1e3,NA,3\n", "test.csv"
    )
    assert_rows(
        houses.read_unlabelled_houses(train_df, test_path),
        [(3, None, 1000.0, None, "7")],
    )
    with pytest.raises(ValueError, match="saleprice"):
        houses.read_labelled_houses(train_df, test_path)
    with pytest.raises(ValueError, match="saleprice"):
        houses.read_houses(spark, test_path)


@pytest.mark.parametrize(
    "content",
    [
        "id,sentence,target\n1,NA,+\n",
        "label,words,id\n+,NA,1\n",
        "row,body,verdict\n1,NA,+\n",
        "id,words,sentence,target,label\n1,x,NA,-,+\n",
    ],
)
def test_review_columns_are_resolved_by_name_or_position(spark, tmp_path, content):
    assert_rows(
        read_reviews(spark, write_csv_file(tmp_path, content)), [(1, "NA", "+")]
    )


@pytest.mark.parametrize(
    ("header", "strict"),
    [
        ("id,words,target", True),
        ("id,sentence,label", True),
        ("id,sentence", False),
        ("id,target", False),
    ],
)
def test_read_reviews_fails_on_missing_required_column(spark, tmp_path, header, strict):
    with pytest.raises(ValueError, match="lacks the columns"):
        read_reviews(spark, write_csv_file(tmp_path, header + "\n"), strict=strict)


def test_read_embeddings_prefers_smaller_dimension_on_frequency_tie(spark):
    vectors = [
        [1.0],
        [2.0],
        [1.0, 2.0],
        [3.0, 4.0],
        [float("inf"), 0.0],
        [None, 0.0],
        [],
        None,
    ]
    df = spark.createDataFrame(
        [(i, v, None) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<float>, label int",
    )
    assert_rows(read_embeddings(spark, df).select("id"), [(0,), (1,)])


def test_uncommitted_version_is_never_current(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "output"))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.publish() as first_version:
        first_version.details["note"] = "é"
    with pytest.raises(KeyboardInterrupt), store.publish():
        raise KeyboardInterrupt
    assert store.current() == first_version
    with store.publish() as latest_version:
        assert store.current() == first_version
    assert store.all() == [first_version, latest_version]
    assert len(list((tmp_path / "output").iterdir())) == 3
