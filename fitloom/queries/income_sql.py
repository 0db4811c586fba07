"""SQL queries for brute-force k-NN on the income dataset, cross joining scored rows with training rows."""

_CATEGORICAL_COLUMNS = (
    "sector",
    "edu",
    "marriage",
    "occupation",
    "race",
    "sex",
    "country",
)
_FEATURES = (
    "age",
    "sector",
    "edu",
    "marriage",
    "occupation",
    "race",
    "sex",
    "hours",
    "country",
)


def _distance(metric: str = "manhattan", width: int = 2, without: str = "") -> str:
    """Return a SQL expression for the distance between scored row ``q`` and training row ``t``."""
    power = 1 if metric == "manhattan" else 2
    terms = {
        name: f"pow({width} * abs(q.{name} - t.{name}) / q.{name}_range, {power})"
        for name in ("age", "hours")
    }
    terms |= {
        name: f"CASE WHEN q.{name} = t.{name} THEN 0 WHEN q.{name}_seen THEN 2 ELSE 1 END"
        for name in _CATEGORICAL_COLUMNS
    }
    total = " + ".join(term for name, term in terms.items() if name != without)
    return f"({total})" if power == 1 else f"sqrt({total})"


def _neighbours(
    splits: tuple[str, ...], k: int, distance_expr: str = _distance()
) -> str:
    """Return a subquery ranking each scored row's k nearest neighbours; ``votes`` is the running positive count."""
    filled_columns = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in _CATEGORICAL_COLUMNS
    )

    def select_split(split: str) -> str:
        label = "NULL" if split == "test" else "coalesce(target = '>50K', false)"
        return f"SELECT '{split}' AS split, id, age, hours, {filled_columns}, {label} AS positive FROM income_{split}"

    seen_flags = ", ".join(
        f"{name} IN (SELECT {name} FROM training) AS {name}_seen"
        for name in _CATEGORICAL_COLUMNS
    )
    ranges = ", ".join(
        f"(SELECT greatest(max({name}) - min({name}), 1) FROM training) AS {name}_range"
        for name in ("age", "hours")
    )
    return f"""(
        WITH training AS ({select_split("train")}),
        scored AS (SELECT *, row_number() OVER () AS row_no, {seen_flags}, {ranges}
                   FROM ({" UNION ALL ".join(map(select_split, splits))})),
        nearest AS (
            SELECT q.row_no, q.split, q.id, q.sex, q.race, q.positive, t.id AS neighbour_id, t.positive AS vote,
                   {_distance("manhattan")} AS manhattan, {_distance("euclidean")} AS euclidean,
                   row_number() OVER (PARTITION BY q.row_no ORDER BY round({distance_expr}, 9), t.id)::INT AS place
            FROM scored q, training t
            QUALIFY place <= {k})
        SELECT *, sum(vote::INT) OVER (PARTITION BY row_no ORDER BY place)::INT AS votes, 2 * votes > place AS predicted
        FROM nearest)"""


def _k_sweep(distance_expr: str) -> str:
    rates = ", ".join(
        f"100 * avg(({condition})::INT) FILTER (split = '{split}') AS {split}_{name}_pct"
        for split in ("train", "dev")
        for name, condition in (("err", "predicted <> positive"), ("pos", "predicted"))
    )
    return f"""
        SELECT *, row_number() OVER (ORDER BY dev_err_pct, k) = 1 AS is_best
        FROM (SELECT place AS k, {rates} FROM {_neighbours(("train", "dev"), 99, distance_expr)}
              WHERE place % 2 = 1 GROUP BY k)"""


TARGET = "CASE WHEN predicted THEN '>50K' ELSE '<=50K' END AS target"
DEV_VOTES = f"(SELECT * FROM {_neighbours(('dev',), 41)} WHERE place = 41)"
TEST_VOTES = f"(SELECT * FROM {_neighbours(('test',), 41)} WHERE place = 41)"

KNN_SUBMISSION = (
    f"SELECT income_test.*, {TARGET} FROM income_test JOIN {TEST_VOTES} USING (id)"
)

KNN_TUNED_SUBMISSION = f"""
    WITH voted AS (SELECT * FROM {_neighbours(("dev", "test"), 99)} WHERE place % 2 = 1)
    SELECT id, {TARGET}, place AS k FROM voted
    WHERE split = 'test' AND place = (
        SELECT place FROM voted WHERE split = 'dev'
        GROUP BY place ORDER BY count_if(predicted <> positive), place LIMIT 1)"""

KNN_UNIT_RANGE_SWEEP = _k_sweep(_distance(width=1))

KNN_METRIC_SWEEP = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, * FROM ({_k_sweep(_distance(metric))})"
    for metric in ("euclidean", "manhattan")
)

KNN_GROUP_AUDIT = f"""
    SELECT attribute, group_value, count(*) AS n_rows,
           100 * avg(positive::INT) AS actual_pos_pct, 100 * avg(predicted::INT) AS predicted_pos_pct
    FROM (SELECT *, unnest(['sex', 'race']) AS attribute, unnest([sex, race]) AS group_value FROM {DEV_VOTES})
    GROUP BY ALL"""

KNN_FEATURE_ABLATION = " UNION ALL ".join(
    f"""
    SELECT '{dropped_feature}' AS dropped, count_if(predicted <> positive)::BIGINT AS dev_errors,
           100 * avg((predicted <> positive)::INT) AS dev_err_pct, 100 * avg(predicted::INT) AS dev_pos_pct
    FROM {_neighbours(("dev",), 41, _distance(without=dropped_feature))} WHERE place = 41"""
    for dropped_feature in ("none", *_FEATURES)
)

VOTE_THRESHOLD_SWEEP = f"""
    WITH shares AS (SELECT positive, votes / 41 AS p FROM {DEV_VOTES}),
    grid AS (SELECT range::INT AS grid_step, (0.2 + 0.005 * range)::DOUBLE AS threshold FROM range(121)),
    swept AS (
        SELECT grid_step, threshold, avg(((p >= threshold) = positive)::INT) AS accuracy,
               avg((p >= threshold)::INT) AS positive_share,
               avg(-ln(greatest(CASE WHEN positive THEN p ELSE 1 - p END, 1e-15))) AS log_loss
        FROM shares, grid GROUP BY ALL)
    SELECT grid_step, threshold, accuracy, positive_share,
           row_number() OVER (ORDER BY accuracy DESC, grid_step) = 1 AS is_best, log_loss
    FROM swept"""

NEAREST_NEIGHBOURS = " UNION ALL ".join(
    f"SELECT id, '{metric}' AS metric, place, neighbour_id, manhattan, euclidean "
    f"FROM {_neighbours(('dev',), 3, _distance(metric))}"
    for metric in ("manhattan", "euclidean")
)


def _unpivot(table: str, columns: tuple[str, ...]) -> str:
    values = ", ".join(f"coalesce({name}::VARCHAR, '')" for name in columns)
    return f"""(
        SELECT *, unnest(range({len(columns)})) AS column_no, unnest({list(columns)}) AS column_name,
               unnest([{values}]) AS category
        FROM {table})"""


def _one_hot_indices(columns: tuple[str, ...]) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY column_no, category) - 1 AS feature_index, column_name, category,
               column_name || '_' || category AS feature, count(*) AS n_rows
        FROM {_unpivot("income_train", columns)} GROUP BY column_no, column_name, category"""


def _min_max_scale(name: str) -> str:
    value_range = f"(SELECT greatest(max({name}) - min({name}), 1) FROM income_train)"
    return f"2 * ({name} - (SELECT min({name}) FROM income_train)) / {value_range} AS {name}_scaled"


ONEHOT_ENCODING = _one_hot_indices(_FEATURES)

DISTANCE_FEATURES = f"""
    WITH people AS (
        SELECT DISTINCT 'train' AS split, * EXCLUDE (target) FROM income_train
        UNION ALL SELECT 'dev', * EXCLUDE (target) FROM income_dev
        UNION ALL SELECT 'test', * FROM income_test)
    SELECT split, id, {_min_max_scale("age")}, {_min_max_scale("hours")},
           list_filter(list(feature_index::INT ORDER BY feature_index), lambda i: i IS NOT NULL) AS indices
    FROM {_unpivot("people", _CATEGORICAL_COLUMNS)} LEFT JOIN ({_one_hot_indices(_CATEGORICAL_COLUMNS)}) USING (column_name, category)
    GROUP BY split, id, age, hours"""
