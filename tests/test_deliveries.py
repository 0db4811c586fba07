"""Tests for the delivery ingestion jobs, using deliberately malformed synthetic files."""

from fitloom.jobs import deliveries
from tests.support import assert_rows


def make_delivery_df(spark, *files):
    rows = [
        (file_id, record_no, split, text)
        for file_id, (split, *texts) in enumerate(files, 1)
        for record_no, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows[::-1], "file_id long, record_no long, split string, raw_text string"
    )


def rejected(spark, result):
    return spark.read.parquet(f"{result.path}/records/status=rejected").select(
        "file_id", "record_no", "reason"
    )


def test_income_records_are_parsed_with_per_file_headers(spark, tmp_path, either_plan):
    delivery_df = make_delivery_df(
        spark,
        (
            "train",
            "id, age, hours, sex, target",
            '1, 30, 40,  " m, ""x"" ", NA ',
            "",
            "2,31,41",
            "3,3.5,40,f,?",
            "x,1,1,1,1,1",
        ),
        ("test", '"hours","id","age"', '" 7 ",+4,20', " "),
    )
    result = deliveries.load_income(spark, delivery_df, str(tmp_path))
    assert_rows(
        result.table.select(
            "file_id", "record_no", "id", "age", "hours", "sex", "target", "edu"
        ),
        [
            (1, 1, 1, 30, 40, ' m, "x" ', "NA ", None),
            (1, 3, 2, 31, 41, "", "", None),
            (2, 1, 4, 20, 7, None, None, None),
        ],
    )
    expected_rejections = [
        (1, 4, "age is not a whole number"),
        (1, 5, "more fields than the header"),
        (2, 2, "id is not a whole number"),
    ]
    assert_rows(rejected(spark, result), expected_rejections)
    assert result.report == {
        "rejected": {reason: 1 for *_, reason in expected_rejections}
    }


HOUSE_FILES = (
    (
        "train",
        "Id,MSSubClass,GrLivArea,zoning,baths",
        '1,20,"1,710", a ,1',
        "2,2.5,1d,None,2",
        "x,20,NA,b,3",
        "4,20,1,c,4,5",
        "",
    ),
    ("train", "baths,Id,SalePrice", "1,5,9.5", "2,6"),
    ("test", "id,BATHS", "7, two "),
)


def test_house_missing_markers_and_invalid_numbers_become_null(spark, tmp_path):
    result = deliveries.load_houses(
        spark, make_delivery_df(spark, *HOUSE_FILES), str(tmp_path)
    )
    assert_rows(
        result.table.select(
            "id", "mssubclass", "grlivarea", "zoning", "baths", "saleprice"
        ),
        [
            (1, 20, None, " a ", 1.0, None),
            (2, None, None, None, 2.0, None),
            (5, None, None, None, 1.0, 9.5),
            (6, None, None, None, 2.0, None),
            (7, None, None, None, None, None),
        ],
    )
    assert_rows(
        rejected(spark, result),
        [(1, 3, "id is not a whole number"), (1, 4, "more fields than the header")],
    )


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark):
    assert_rows(
        deliveries.infer_house_schema(
            spark, make_delivery_df(spark, *HOUSE_FILES)
        ).table,
        [
            ("Id", 5, 0, "string", "id"),
            ("MSSubClass", 3, 0, "double", "categorical"),
            ("GrLivArea", 2, 1, "string", "categorical"),
            ("zoning", 2, 1, "string", "categorical"),
            ("baths", 5, 0, "bigint", "numeric"),
            ("SalePrice", 1, 1, "double", "target"),
        ],
    )


def test_invalid_numbers_are_reported_verbatim(spark):
    report_df = deliveries.find_bad_house_numbers(
        spark, make_delivery_df(spark, *HOUSE_FILES)
    ).table
    assert_rows(
        report_df, [(1, "grlivarea", 2, 2, 1, "1,710"), (3, "baths", 1, 1, 1, " two ")]
    )


LONG_TEXT = 'a ""b"",\n' * 50_000
REVIEW_FILES = (
    (
        "train",
        "target,words,id,label",
        '-,"a,\r\n\\",1,+',
        "+,NA,2,+ ",
        "+, b ,3",
        "",
        f'-,"{LONG_TEXT}",4,-',
    ),
    ("dev", "id,sentence", "5,lost"),
    ("train", "row,body,verdict", "6,c,+", "seven,d,+", "8,e,f,+"),
    ("test", "ID,Sentence", "9,g", "10"),
    ("test", "sentence,id"),
)


def test_rejects_entire_review_file_without_label_column(spark, tmp_path):
    result = deliveries.load_labelled_reviews(
        spark, make_delivery_df(spark, *REVIEW_FILES), str(tmp_path)
    )
    expected = [
        (1, "a,\r\n\\", 1),
        (2, None, -1),
        (3, " b ", -1),
        (4, LONG_TEXT.replace('""', '"'), -1),
        (6, "c", 1),
    ]
    assert_rows(result.table.select("id", "sentence", "y"), expected)
    assert_rows(
        rejected(spark, result),
        [
            (2, 0, "the whole file has no label column"),
            (3, 2, "id is not a whole number"),
            (3, 3, "more fields than the header"),
        ],
    )


def test_unlabelled_reviews_include_text_column_name(spark, tmp_path):
    result = deliveries.load_unlabelled_reviews(
        spark, make_delivery_df(spark, *REVIEW_FILES), str(tmp_path)
    )
    assert_rows(
        result.table, [(4, 1, 9, "Sentence", "g"), (4, 2, 10, "Sentence", None)]
    )


def test_validates_all_review_files_including_empty_ones(spark):
    assert_rows(
        deliveries.check_reviews(spark, make_delivery_df(spark, *REVIEW_FILES)).table,
        [
            (1, "train", False, "sentence", 5, 1, 1, 0),
            (2, "dev", False, "target", 1, 0, 0, 0),
            (3, "train", False, "id,sentence,target", 3, 0, 0, 1),
            (4, "test", False, "id,sentence", 2, 0, 1, 0),
            (5, "test", True, "", 0, 0, 0, 0),
        ],
    )
