"""SQL queries that build vocabularies and feature vectors for the review dataset."""

_WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# DuckDB lower-cases one code point at a time, so the dotted I and the final sigma are handled first.
_LOWERCASE_SENTENCE = r"""lower(regexp_replace(replace(coalesce(sentence, ''), 'İ', 'i' || chr(775)),
    '([\p{Lu}\p{Ll}]\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g'))"""
_SPLITS = """(
    SELECT DISTINCT 'train' AS split, id, sentence FROM review_train
    UNION ALL SELECT 'dev', id, sentence FROM review_dev
    UNION ALL SELECT 'test', id, sentence FROM review_test)"""
_IS_POSITIVE = "coalesce(target = '+', false)"


def _with_row_number(table: str) -> str:
    return f"(SELECT *, row_number() OVER () AS row_no FROM {table})"


def _tokens(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (sentence, tokens), unnest(tokens) AS token, unnest(range(len(tokens))) AS place
        FROM (SELECT *, regexp_extract_all(sentence, '[^{_WHITESPACE_CHARS}]+') AS tokens FROM {_with_row_number(table)}))"""


def _terms(analyzer: str, table: str) -> str:
    if analyzer == "w":
        tokens, ngram_sizes, concat_op = (
            f"regexp_extract_all({_LOWERCASE_SENTENCE}, '{_WORD_PATTERN}')",
            (1, 2),
            " || ' ' || ",
        )
    else:
        normalized_text = f"regexp_replace({_LOWERCASE_SENTENCE}, '[{_WHITESPACE_CHARS}]{{2,}}', ' ', 'g')"
        tokens, ngram_sizes, concat_op = (
            f"string_split({normalized_text}, '')",
            (3, 4, 5),
            " || ",
        )
    ngrams = ", ".join(
        concat_op.join(f"lead(unit, {offset}) OVER text" for offset in range(n))
        for n in ngram_sizes
    )
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (unit, place, runs), unnest(runs) AS term
            FROM (SELECT *, [{ngrams}] AS runs
                  FROM (SELECT * EXCLUDE (sentence, units), unnest(units) AS unit, unnest(range(len(units))) AS place
                        FROM (SELECT *, {tokens} AS units FROM {_with_row_number(table)}))
                  WINDOW text AS (PARTITION BY row_no ORDER BY place)))
        WHERE term IS NOT NULL)"""


def _idf(analyzer: str) -> str:
    n_docs = "(SELECT count(*) FROM review_train)"
    return f"""
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, ln((1 + {n_docs}) / (1 + df)) + 1 AS idf
        FROM (SELECT term, count(DISTINCT row_no) AS df FROM {_terms(analyzer, "review_train")} GROUP BY term)
        WHERE df BETWEEN 2 AND 0.95 * {n_docs}"""


def _tfidf(analyzer: str, table: str, keys: str = "id") -> str:
    return f"""(
        SELECT {keys}, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {keys})) AS weight
        FROM (SELECT {keys}, term, term_index, (1 + ln(count(*))) * idf AS raw
              FROM {_terms(analyzer, table)} JOIN ({_idf(analyzer)}) USING (term) GROUP BY {keys}, term, term_index, idf))"""


TRAINING_TOKENS = _tokens("review_train")
_TOKEN_COUNTS = f"""(
    SELECT token, count(*) AS occurrences, min((id, place)) AS first_seen FROM {TRAINING_TOKENS} GROUP BY token)"""

CSV_EXPORT = "SELECT id, coalesce(sentence, '') AS sentence, coalesce(target, '') AS target FROM review_train"

CLASS_BALANCE = f"""
    SELECT split, label_rule, count_if(label = '+')::BIGINT AS positives, count_if(label <> '+')::BIGINT AS negatives,
           count_if(label NOT IN ('+', '-'))::BIGINT AS odd_labels,
           CASE WHEN positives * negatives = 0 THEN 1 ELSE negatives / positives END AS positive_weight
    FROM (SELECT split, unnest(['exact', 'trimmed']) AS label_rule,
                 unnest([target, regexp_replace(target, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')]) AS label
          FROM (SELECT 'train' AS split, coalesce(target, '') AS target FROM review_train
                UNION ALL SELECT 'dev', coalesce(target, '') FROM review_dev))
    GROUP BY split, label_rule"""

BAG_OF_WORDS = f"SELECT id, token, count(DISTINCT place) AS occurrences FROM {TRAINING_TOKENS} GROUP BY id, token"

PRUNED_BAG_OF_WORDS = f"""
    SELECT * FROM ({BAG_OF_WORDS}) WHERE token IN (SELECT token FROM {_TOKEN_COUNTS} WHERE occurrences >= 2)"""

VOCABULARY_PRUNING = f"""
    WITH counts AS {_TOKEN_COUNTS},
    uses AS (SELECT id, coalesce(occurrences, 0) AS occurrences
             FROM {_tokens("review_dev")} LEFT JOIN counts USING (token))
    SELECT min_count, (SELECT count(*) FROM counts) AS total_tokens,
           (SELECT count(*) FROM counts WHERE occurrences >= min_count) AS kept_tokens,
           (SELECT count(*) FROM counts WHERE occurrences < min_count) AS pruned_tokens,
           (SELECT count(*) FROM uses WHERE occurrences < min_count) AS dev_unknown,
           (SELECT count(*) FROM review_dev)
               - (SELECT count(DISTINCT id) FROM uses WHERE occurrences >= min_count) AS dev_empty_rows
    FROM (SELECT range::INT AS min_count FROM range(1, 11))"""

CAPPED_VOCABULARY = f"""
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_index, occurrences
    FROM (SELECT * FROM {_TOKEN_COUNTS} WHERE occurrences >= 2 ORDER BY occurrences DESC, first_seen LIMIT 2000)"""

FREQUENT_TOKENS = f"""
    SELECT token, occurrences AS estimate, sum(occurrences) OVER ()::BIGINT AS total
    FROM {_TOKEN_COUNTS} QUALIFY estimate >= 0.0002 * total"""

COUNT_VECTORS = f"""
    WITH vocabulary AS (
        SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS token_index
        FROM {_TOKEN_COUNTS} WHERE occurrences >= 2),
    vectors AS (
        SELECT split, id, list(token_index ORDER BY token_index) AS indices, list(uses ORDER BY token_index) AS counts
        FROM (SELECT split, id, token_index, count(*)::INT AS uses
              FROM {_tokens(_SPLITS)} JOIN vocabulary USING (token) GROUP BY ALL)
        GROUP BY split, id)
    SELECT split, id, coalesce(indices, []) AS indices, coalesce(counts, []) AS counts,
           (SELECT count(*) FROM vocabulary) AS width
    FROM {_SPLITS} LEFT JOIN vectors USING (split, id)"""

WORD_IDF = _idf("w")
CHAR_IDF = _idf("c")
WORD_TFIDF = f"SELECT split, id, term, weight FROM {_tfidf('w', _SPLITS, 'split, id')}"
CHAR_TFIDF = f"SELECT id, term, weight FROM {_tfidf('c', 'review_dev')}"

TFIDF_UNION = f"""
    SELECT id, term_index AS feature_index, 'w__' || term AS feature, weight FROM {_tfidf("w", "review_test")}
    UNION ALL
    SELECT id, term_index + (SELECT count(*) FROM ({WORD_IDF})), 'c__' || term, weight
    FROM {_tfidf("c", "review_test")}"""

SIGNED_TOKEN_TOTALS = f"""
    SELECT token, coalesce(sum(y) FILTER (split = 'train'), 0)::BIGINT AS train_total,
           coalesce(sum(y) FILTER (split = 'dev'), 0)::BIGINT AS dev_total,
           train_total + dev_total AS merged, train_total - dev_total AS difference
    FROM (SELECT *, CASE WHEN {_IS_POSITIVE} THEN 1 ELSE -1 END AS y
          FROM (SELECT 'train' AS split, * FROM {TRAINING_TOKENS}
                UNION ALL SELECT 'dev', * FROM {_tokens("review_dev")}))
    GROUP BY token"""


def _class_mean(class_condition: str) -> str:
    return f"count_if({class_condition}) / (SELECT greatest(count_if({class_condition}), 1) FROM review_train)"


CLASS_CONTRAST = f"""
    SELECT *, positive_mean - negative_mean AS contrast
    FROM (SELECT token, count(*) AS occurrences, {_class_mean(_IS_POSITIVE)} AS positive_mean,
                 {_class_mean(f"NOT {_IS_POSITIVE}")} AS negative_mean
          FROM {TRAINING_TOKENS} GROUP BY token)"""

CLASS_DOT_SCORES = f"""
    SELECT id, count(DISTINCT token) AS known_tokens,
           coalesce(sum(positive_mean), 0) AS positive_dot, coalesce(sum(negative_mean), 0) AS negative_dot
    FROM review_test LEFT JOIN (SELECT * FROM {_tokens("review_test")} JOIN ({CLASS_CONTRAST}) USING (token)) USING (id)
    GROUP BY id"""
