"""Batch SQL equivalents of the streaming jobs' final output tables."""

from fitloom.queries.deliveries_sql import INCOME_RECORDS
from fitloom.queries.houses_sql import TRAINING_NUMBERS
from fitloom.queries.income_sql import DEV_VOTES, TARGET, TEST_VOTES
from fitloom.queries.reviews_sql import TRAINING_TOKENS

INCOME_SCORING = f"SELECT id, votes, {TARGET} FROM {TEST_VOTES}"

INCOME_GROUP_MONITOR = f"""
    SELECT sex, race, count(*) AS n_rows, count_if(positive)::BIGINT AS actual_positives,
           count_if(predicted)::BIGINT AS predicted_positives, count_if(positive <> predicted)::BIGINT AS errors
    FROM {DEV_VOTES} GROUP BY sex, race"""

INCOME_DELIVERY_MERGE = f"""
    SELECT split, id, * EXCLUDE (split, id) FROM ({INCOME_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY file_id DESC, record_no DESC) = 1"""

HOUSE_SCALING_STATISTICS = f"""
    SELECT column_name, count(value) AS n_present, count(*) - count(value) AS n_missing, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS deviation
    FROM {TRAINING_NUMBERS} GROUP BY column_name"""

REVIEW_VOCABULARY = f"""
    SELECT token, count(*) AS occurrences, count(DISTINCT row_no) AS n_rows, count(*) >= 2 AS kept
    FROM {TRAINING_TOKENS} GROUP BY token"""
