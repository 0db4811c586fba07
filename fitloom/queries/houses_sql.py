"""SQL queries for profiling and feature engineering on the house dataset."""

from fitloom.functions.values import MISSING_MARKERS
from fitloom.sources.houses import HOUSE_TYPES, get_numeric_columns, without_price

_NUMERIC_COLUMNS = get_numeric_columns(without_price(HOUSE_TYPES))
_CATEGORICAL_COLUMNS = [
    *(name for name, dtype in HOUSE_TYPES.items() if dtype == "string"),
    "mssubclass",
]
_FEATURES = [*_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS]


def _null_if_missing(name: str) -> str:
    conditions = {
        "string": f"{name} NOT IN {MISSING_MARKERS}",
        "double": f"NOT isnan({name})",
        "bigint": "true",
    }
    return f"CASE WHEN {conditions[HOUSE_TYPES[name]]} THEN {name} END"


def _unpivot(table: str, columns: list[str], dtype: str) -> str:
    values = ", ".join(f"({_null_if_missing(name)})::{dtype}" for name in columns)
    return f"(SELECT id, unnest({columns}) AS column_name, unnest([{values}]) AS value FROM {table})"


def _impute(name: str, train_table: str) -> str:
    values = f"(SELECT {_null_if_missing(name)} AS value FROM {train_table})"
    if name in _NUMERIC_COLUMNS:
        return (
            f"coalesce({_null_if_missing(name)}, (SELECT median(value) FROM {values}))"
        )
    mode = f"SELECT value FROM {values} WHERE value IS NOT NULL GROUP BY value ORDER BY count(*) DESC, value LIMIT 1"
    return f"coalesce({_null_if_missing(name)}, ({mode}))"


def _one_hot_features(train_table: str) -> str:
    return (
        "["
        + ", ".join(
            f"'cat__{name}_' || {_impute(name, train_table)}"
            for name in _CATEGORICAL_COLUMNS
        )
        + "]"
    )


TRAINING_NUMBERS = _unpivot("house_train", _NUMERIC_COLUMNS, "DOUBLE")

FEATURE_CENSUS = f"""
    SELECT column_name, uniques, uniques - 1 AS contributes, n_rows,
           sum(uniques) OVER ()::BIGINT AS width, sum(uniques - 1) OVER ()::BIGINT AS width_drop_one
    FROM (SELECT column_name, count(DISTINCT value) + bool_or(value IS NULL)::INT AS uniques, count(*) AS n_rows
          FROM {_unpivot("house_train", _FEATURES, "VARCHAR")} GROUP BY column_name)"""

NUMERIC_STATISTICS = f"""
    SELECT column_name, count(value) AS n_present, count(*) - count(value) AS n_missing,
           min(value) AS min_value, max(value) AS max_value, median(value) AS median_value,
           quantile_cont(value, 0.99) AS q99, avg(filled) AS filled_mean, stddev_pop(filled) AS filled_deviation
    FROM (SELECT *, coalesce(value, median(value) OVER (PARTITION BY column_name)) AS filled
          FROM {_unpivot("house_train", get_numeric_columns(HOUSE_TYPES), "DOUBLE")})
    GROUP BY column_name"""

UNSEEN_CATEGORIES = f"""
    WITH known AS (SELECT DISTINCT column_name, coalesce(value, '') AS value, true AS seen
                   FROM {_unpivot("house_train", _FEATURES, "VARCHAR")}),
    scored AS (
        SELECT 'dev' AS split, column_name, coalesce(value, '') AS value
        FROM {_unpivot("house_dev", _FEATURES, "VARCHAR")}
        UNION ALL SELECT 'test', column_name, coalesce(value, '') FROM {_unpivot("house_test", _FEATURES, "VARCHAR")})
    SELECT split, column_name, count(*) AS n_rows, count(*) - count(seen) AS unseen_rows,
           count(DISTINCT value) FILTER (seen IS NULL) AS unseen_values
    FROM scored LEFT JOIN known USING (column_name, value) GROUP BY ALL"""

OUTLIER_TRIM = f"""
    SELECT id, count(*) AS copies,
           CASE WHEN area IS NULL THEN 'missing' WHEN area > area_cutoff AND saleprice > price_cutoff THEN 'both'
                WHEN area > area_cutoff THEN 'area' WHEN saleprice > price_cutoff THEN 'price'
                ELSE 'kept' END AS verdict,
           area_cutoff, price_cutoff
    FROM (SELECT id, {_null_if_missing("grlivarea")} AS area, saleprice, quantile_cont(area, 0.99) OVER () AS area_cutoff,
                 quantile_cont(saleprice, 0.99) OVER () AS price_cutoff
          FROM house_train)
    GROUP BY ALL"""

IMPUTED_TABLE = f"""
    SELECT id, {", ".join(f"{_impute(name, 'house_train')} AS {name}" for name in HOUSE_TYPES if name in _FEATURES)}
    FROM house_test"""

FEATURE_DICTIONARY = f"""
    WITH features AS (
        SELECT 'num__' || column_name AS feature, column_name, NULL AS category, count(*) AS n_rows
        FROM {TRAINING_NUMBERS} WHERE value IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'cat__' || column_name || '_' || value, column_name, value, count(*)
        FROM {_unpivot("house_train", _CATEGORICAL_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT row_number() OVER (ORDER BY list_position({_FEATURES}, column_name),
                   CASE WHEN column_name = 'mssubclass' THEN category::BIGINT END, category) - 1 AS feature_index, *
        FROM features)
    SELECT *, category IS NOT NULL
              AND row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, feature_index) = 1 AS is_fill
    FROM numbered"""

LINEAR_FEATURES = f"""
    SELECT id, 'num__' || column_name AS feature,
           (coalesce(value, median_value) - filled_mean) / coalesce(nullif(filled_deviation, 0), 1) AS feature_value
    FROM {_unpivot("house_dev", _NUMERIC_COLUMNS, "DOUBLE")} JOIN ({NUMERIC_STATISTICS}) USING (column_name) WHERE n_present > 0
    UNION ALL
    SELECT id, feature, 1 FROM (SELECT id, unnest({_one_hot_features("house_train")}) AS feature FROM house_dev)
    WHERE feature IN (SELECT feature FROM ({FEATURE_DICTIONARY}))"""

TREE_FEATURES = f"""
    WITH kept AS (SELECT house_train.*, copies FROM house_train JOIN ({OUTLIER_TRIM}) USING (id) WHERE verdict = 'kept')
    SELECT DISTINCT id, copies, {", ".join(f"{_impute(name, 'kept')} AS {name}" for name in _NUMERIC_COLUMNS)},
           list_sort(list_filter(named, lambda name: name IS NOT NULL)) AS indicators, ln(1 + saleprice) AS log_price
    FROM (SELECT *, {_one_hot_features("kept")} AS named FROM kept)"""


def _scaled_features(table: str) -> str:
    def scale(name: str) -> str:
        col_min, col_max = (
            f"(SELECT {agg}({_null_if_missing(name)}) FROM house_train)"
            for agg in ("min", "max")
        )
        return f"2 * ({_impute(name, 'house_train')} - {col_min}) / coalesce(nullif({col_max} - {col_min}, 0), 1)"

    return f"(SELECT * REPLACE ({', '.join(f'coalesce({scale(n)}, 0) AS {n}' for n in _NUMERIC_COLUMNS)}) FROM {table})"


def _nearest_sales(metric: str, distance_expr: str) -> str:
    return f"""
    SELECT id, '{metric}' AS metric, generate_subscripts(nearest, 1)::INT AS place, unnest(nearest, recursive := true)
    FROM (SELECT id, min_by(struct_pack(neighbour_id, distance, neighbour_price), (round(distance, 9), neighbour_id), 3)
                     AS nearest
          FROM (SELECT q.id, t.id AS neighbour_id, {distance_expr} AS distance, t.saleprice AS neighbour_price
                FROM {_scaled_features("house_test")} q, {_scaled_features("house_train")} t)
          GROUP BY id)"""


INDEXED_NEIGHBOURS = f"""
    {_nearest_sales("euclidean", f"sqrt({' + '.join(f'(q.{n} - t.{n}) * (q.{n} - t.{n})' for n in _NUMERIC_COLUMNS)})")}
    UNION ALL {_nearest_sales("manhattan", " + ".join(f"abs(q.{n} - t.{n})" for n in _NUMERIC_COLUMNS))}"""
