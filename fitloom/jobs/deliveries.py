"""Jobs that validate incoming CSV records and load them into typed tables.

Each load parses every record once. Valid records are written to the ``records/status=accepted`` partition, and
invalid records to ``records/status=rejected`` with their raw text and rejection reason.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from fitloom.jobs.results import JobResult, staged
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.sources import houses, income, reviews
from fitloom.sources.deliveries import ValidatedRecords, read_delivery
from fitloom.sources.tables import Source


def _load_deliveries(
    spark: SparkSession, validated: ValidatedRecords, output: str
) -> JobResult:
    records = validated.records.withColumn(
        "status", when(col("reason").isNull(), "accepted").otherwise("rejected")
    )
    reader = spark.read.schema(records.schema)
    with staged(spark, output, ["records"]) as run:
        records.write.partitionBy("status").parquet(f"{run.path}/records")
        rejected = reader.parquet(f"{run.path}/records").where("status = 'rejected'")
        report = run.details["report"] = {
            "rejected": dict(rejected.groupBy("reason").count().collect())
        }
    accepted = (
        reader.parquet(f"{output}/records").where("status = 'accepted'").drop("status")
    )
    return JobResult(ValidatedRecords(accepted).accepted, report, output)


def load_income(spark: SparkSession, delivery: Source, output: str) -> JobResult:
    """Load income files, trimming leading spaces from fields and treating no value as missing."""
    records = read_delivery(spark, delivery)
    return _load_deliveries(
        spark,
        income.parse_income_delivery(
            records, materialize_with_stats(income.resolve_income_layouts(records))
        ),
        output,
    )


def load_houses(spark: SparkSession, delivery: Source, output: str) -> JobResult:
    """Load house files with the training schema; missing-value markers and invalid numbers become null."""
    return _load_deliveries(
        spark,
        houses.parse_house_delivery(read_delivery(spark, delivery), houses.HOUSE_TYPES),
        output,
    )


def infer_house_schema(spark: SparkSession, delivery: Source) -> JobResult:
    """Infer the type and role of each column from the house training files."""
    return JobResult(
        houses.infer_delivery_schema(read_delivery(spark, delivery, ["train"]))
    )


def find_bad_house_numbers(spark: SparkSession, delivery: Source) -> JobResult:
    """Report, per file and numeric column, the cast failures that a load would silently convert to null."""
    return JobResult(
        houses.count_cast_failures(read_delivery(spark, delivery), houses.HOUSE_TYPES)
    )


def load_labelled_reviews(
    spark: SparkSession, delivery: Source, output: str
) -> JobResult:
    """Load the train and dev review files as id, sentence and class, regardless of header names."""
    return _load_deliveries(
        spark,
        reviews.parse_labelled_delivery(
            read_delivery(spark, delivery, ["train", "dev"])
        ),
        output,
    )


def load_unlabelled_reviews(
    spark: SparkSession, delivery: Source, output: str
) -> JobResult:
    """Load the test review files as id and sentence, regardless of header names."""
    return _load_deliveries(
        spark,
        reviews.parse_unlabelled_delivery(read_delivery(spark, delivery, ["test"])),
        output,
    )


def check_reviews(spark: SparkSession, delivery: Source) -> JobResult:
    """Validate each review file's header against the strict schema and count its malformed records."""
    return JobResult(reviews.check_delivery(read_delivery(spark, delivery)))
