"""Read dense embedding vectors with optional class labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, desc, forall

from fitloom.functions.values import finite
from fitloom.sources.tables import Source, conform, open_source

EMBEDDING_TYPES = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def read_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid vectors as points with an ``id`` and a ``label``.

    A vector is valid if it is non-empty, all its elements are finite, and it has the most common dimension among
    such vectors. Ties go to the smaller dimension.
    """
    df = conform(open_source(spark, source), EMBEDDING_TYPES)
    dimension = array_size("embedding")
    finite_df = df.where(
        (dimension > 0)
        & forall("embedding", lambda element: finite(element).isNotNull())
    )
    most_common = (
        finite_df.groupBy(dimension.alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    return finite_df.where(
        dimension == (most_common.length if most_common else 0)
    ).select(
        col("vec_id").alias("id"),
        "label",
        col("embedding").alias("numbers"),
        array().cast("array<int>").alias("codes"),
    )
