"""Target transforms for labels and prices, and their inverses for predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expm1,
    lit,
    log1p,
    nanvl,
    raise_error,
    when,
)


def encode_label(label: Column, positive_label: str, negative_code: int = 0) -> Column:
    """Encode an exact match of ``positive_label`` as 1 and anything else, including null, as ``negative_code``."""
    return when(label == positive_label, 1).otherwise(negative_code)


def decode_label(
    is_positive: Column, positive_label: str, negative_label: str
) -> Column:
    """Map a boolean prediction to its class label."""
    return when(is_positive, positive_label).otherwise(negative_label)


def to_log_space(target: Column) -> Column:
    """Return ``ln(1 + target)``. Missing or negative targets fail the job so aggregates cannot silently skip them."""
    target_str = coalesce(target.cast("string"), lit("null"))
    error_message = concat(
        lit("A target must be present and not negative, but one is "), target_str
    )
    return when(nanvl(target, lit(-1.0)) >= 0, log1p(target)).otherwise(
        raise_error(error_message)
    )


def from_log_space(score: Column, floor: float | None = None) -> Column:
    """Return ``exp(score) - 1``, clipped to a minimum of ``floor`` if given. Nulls are preserved."""
    value = expm1(score)
    return value if floor is None else when(value < floor, floor).otherwise(value)
