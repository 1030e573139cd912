"""SQL expressions and CTEs shared by the `*_SQL` statements."""


def trimmed(field: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020 from a field."""
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(field: str) -> str:
    """Return SQL that parses a trimmed decimal field as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""


def number_or_missing(field: str) -> str:
    """Return SQL that parses like `number` but maps the missing-value token 'NA' to -1."""
    return f"CASE WHEN {field} = 'NA' THEN -1 ELSE {number(field)} END"


def quoted_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted, trimmed fields."""
    unquoted = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"list_transform({fields}, lambda f: {trimmed(unquoted)})"


def field_by_name(name: str) -> str:
    """Return SQL that selects the `fields` entry at the last occurrence of `name` in `names`."""
    return f"fields[len(names) + 1 - list_position(list_reverse(names), '{name}')]"


def is_valid(features: str = "features") -> str:
    """Return a SQL predicate that checks that a list holds exactly ten finite numbers."""
    finite_values = f"list_filter({features}, lambda x: isfinite(x))"
    return f"coalesce(len({features}) = 10 AND len({finite_values}) = 10, false)"


def unnest_features(table: str) -> str:
    """Return a subquery that explodes valid rows into `feature_no` and `feature_value` pairs."""
    return f"""(
        SELECT *, unnest(range(10))::INTEGER AS feature_no, unnest(features) AS feature_value
        FROM {table} WHERE {is_valid()}
    )"""


def expected_depth(size: str) -> str:
    """Return SQL for the standard expected isolation depth among `size` rows."""
    return f"""CASE WHEN {size} > 2
        THEN 2 * (ln(greatest({size} - 1, 1)) + 0.5772156649e0) - 2e0 * ({size} - 1) / {size}
        WHEN {size} = 2 THEN 1 ELSE 0 END"""


def whole_expected_depth(size: str) -> str:
    """Return SQL for the integer expected isolation depth, which is null for `size` below 2."""
    return f"""CASE WHEN {size} > 1
        THEN floor(2 * (ln(greatest({size} - 1, 1)) + 0.5772156649e0) - 1)::INTEGER END"""


def traversal_ctes(input_sql: str) -> str:
    """Build a WITH clause that traverses saved forests for `(id, forest_name, features)` rows.

    It defines the CTEs `visits` (every node visited), `leaves` and `scores`.
    """
    return f"""
    WITH RECURSIVE subjects AS (SELECT * FROM ({input_sql}) WHERE {is_valid()}),
    visits AS (
        SELECT id, features, 0 AS depth, n.*
        FROM subjects s JOIN forest_nodes n ON n.forest_name = s.forest_name AND n.node_no = 1
        UNION ALL
        SELECT id, features, depth + 1, n.*
        FROM visits v JOIN forest_nodes n
          ON n.forest_name = v.forest_name AND n.tree_no = v.tree_no
         AND n.node_no = 2 * v.node_no + (features[v.split_column + 1] >= v.split_value)::INTEGER
        WHERE v.split_column >= 0
    ),
    leaves AS (
        SELECT id, forest_name, tree_no, node_no, depth,
               depth + {expected_depth("leaf_size")} AS path,
               (depth + coalesce({whole_expected_depth("leaf_size")}, 1))::DOUBLE AS whole_path
        FROM visits WHERE split_column < 0
    ),
    scores AS (
        SELECT id, forest_name, favg(path) AS mean_path,
               pow(2, -favg(path) / {expected_depth("sample_size")}) AS score
        FROM leaves JOIN forests USING (forest_name)
        GROUP BY id, forest_name, sample_size
    )"""


def application_traversal_ctes(*forest_names: str) -> str:
    """Build `traversal_ctes` for all applications, plus `scored` (valid rows with their scores)."""
    input_sql = f"""SELECT app_id AS id, unnest({list(forest_names)}) AS forest_name, features
                   FROM applications"""
    return f"""{traversal_ctes(input_sql)},
    scored AS (
        SELECT a.*, forest_name, score, round(score, 9) AS rankable
        FROM applications a JOIN scores ON id = app_id
    )"""


def area_under_roc(input_sql: str, group_key: str) -> str:
    """Return SQL for class counts and rank-sum ROC AUC of `(score, label)` rows by `group_key`."""
    return f"""
    SELECT {group_key}, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_key}, score) - 1) / 2 AS mean_rank
        FROM ({input_sql}) WHERE label IN (0, 1) AND isfinite(score)
    )
    GROUP BY {group_key}"""


CREDIT_FIELDS = f"""(
    SELECT *, list_transform(string_split(line, ','), lambda f: {trimmed("f")}) AS fields
    FROM credit_lines
)"""

CREDIT_DATA_LINES = f"""(
    SELECT *, len(numbers) = 11 AND list_count(numbers) = 11 AS is_good
    FROM (
        SELECT *, list_transform(fields[2:], lambda f: {number_or_missing("f")}) AS numbers
        FROM {CREDIT_FIELDS}
        WHERE fields[2] IS DISTINCT FROM 'SeriousDlqin2yrs' AND fields <> ['']
    )
)"""

CREDIT_RECORDS = f"""(
    SELECT file_id, line_no, fields[1] AS row_ref, numbers[1] AS label, numbers[2:] AS features
    FROM {CREDIT_DATA_LINES} WHERE is_good
)"""

NAMED_FEATURES = """
    features[1] AS card_use, features[2] AS age, features[3] AS late_short,
    features[4] AS debt_share, features[5] AS income, features[6] AS financed_lines,
    features[7] AS late_long, features[8] AS home_loans, features[9] AS months_at_job,
    features[10] AS household"""

BROKER_HEADERS = f"""(
    SELECT file_id, line AS header, {quoted_fields("line")} AS names
    FROM broker_lines WHERE line_no = 1
)"""

BROKER_RECORDS = f"""(
    SELECT file_id, line_no, names, {quoted_fields("line")} AS fields
    FROM broker_lines JOIN {BROKER_HEADERS} USING (file_id)
    WHERE line <> header AND {trimmed("line")} <> ''
)"""

DISTINCT_POSTINGS = "(SELECT DISTINCT * FROM postings)"

DISTINCT_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM application_feed)"

LATEST_MESSAGES = """(
    SELECT * FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""
