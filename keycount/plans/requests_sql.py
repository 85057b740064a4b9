"""DuckDB SQL stating what the generators and request jobs return (views named after the tables)."""

from keycount.plans.activity_sql import estimate_ctes, registers_ctes


def _h(text: str) -> str:
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


_SEED_I = "CAST(seed AS VARCHAR) || ':value:' || CAST(i AS VARCHAR)"
_ROWS_OK = "regexp_full_match(rows, '[0-9]+') AND TRY_CAST(rows AS BIGINT) >= 1"
_COLS_OK = "regexp_full_match(cols, '[0-9]+') AND TRY_CAST(cols AS BIGINT) >= 1"
_UNIFORM = "lower(category) IN ('normal', 'uniform')"
_SKEW = "lower(category) = 'skew'"
_SKEW_VALUE = (
    f"CASE WHEN {_h(_SEED_I)} / 4294967296.0 <= 0.5 THEN '21' "
    f"WHEN {_h(_SEED_I)} / 4294967296.0 <= 0.8 THEN '31' ELSE '41' END"
)
_UNIFORM_VALUE = f"CAST({_h(_SEED_I)} % n AS VARCHAR)"
_FILLER_TEXT = "CAST(seed AS VARCHAR) || ':Col-' || CAST(k AS VARCHAR) || ':' || CAST(i AS VARCHAR)"
_FILLERS = f"list_transform(range(2, c + 1), lambda k: ({_h(_FILLER_TEXT)} % 10000)::BIGINT)"


def _requests(where: str) -> str:
    return (
        f"SELECT request_id, salt AS seed, TRY_CAST(rows AS BIGINT) AS n, TRY_CAST(cols AS BIGINT) AS c, "
        f"lower(category) AS kind FROM count_requests WHERE {where}"
    )


UNIFORM_KEYS = (
    f"WITH r AS ({_requests(_UNIFORM + ' AND ' + _ROWS_OK)}) "
    f"SELECT request_id, i AS id, {_UNIFORM_VALUE} AS value FROM r, range(r.n) t(i)"
)

SKEWED_KEYS = (
    f"WITH r AS ({_requests(_SKEW + ' AND ' + _ROWS_OK)}) "
    f"SELECT request_id, i AS id, {_SKEW_VALUE} AS value FROM r, range(r.n) t(i)"
)

UNIFORM_KEYS_WITH_FILLERS = (
    f"WITH r AS ({_requests(_UNIFORM + ' AND ' + _ROWS_OK + ' AND ' + _COLS_OK)}) "
    f"SELECT request_id, i AS id, {_UNIFORM_VALUE} AS value, {_FILLERS} AS fillers FROM r, range(r.n) t(i)"
)

REQUEST_TABLES = (
    f"WITH r AS ({_requests('(' + _UNIFORM + ' OR ' + _SKEW + ') AND ' + _ROWS_OK + ' AND ' + _COLS_OK)}) "
    f"SELECT request_id, i AS id, CASE WHEN kind = 'skew' THEN {_SKEW_VALUE} ELSE {_UNIFORM_VALUE} END AS value, "
    f"{_FILLERS} AS fillers FROM r, range(r.n) t(i)"
)

WEIGHT_SPEC_CHECKS = (
    "SELECT spec, count(*)::BIGINT AS items, coalesce(sum(weight), 0.0)::DOUBLE AS weight_sum, "
    "CASE WHEN count(*) FILTER (WHERE item IS NULL) > 0 THEN 'null_item' "
    "WHEN count(*) FILTER (WHERE weight IS NULL) > 0 THEN 'null_weight' "
    "WHEN count(*) FILTER (WHERE weight < 0) > 0 THEN 'negative_weight' "
    "WHEN count(DISTINCT item) < count(item) THEN 'repeated_item' "
    "WHEN abs(coalesce(sum(weight), 0.0) - 1.0) > 1e-9 THEN 'bad_sum' ELSE 'ok' END AS reason, "
    "reason = 'ok' AS usable FROM weight_specs GROUP BY spec"
)

_DRAW_TEXT = "'42:' || spec || ':' || CAST(i AS VARCHAR)"

WEIGHTED_DRAWS = (
    f"WITH v AS ({WEIGHT_SPEC_CHECKS}), "
    "items AS (SELECT spec, item, sum(weight) OVER (PARTITION BY spec ORDER BY item "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM weight_specs "
    "WHERE spec IN (SELECT spec FROM v WHERE usable)), "
    f"d AS (SELECT spec, i AS id, {_h(_DRAW_TEXT)} / 4294967296.0 AS u "
    "FROM (SELECT spec FROM v WHERE usable) s, range(10000) t(i)) "
    "SELECT d.spec, d.id, coalesce((SELECT min(item) FROM items WHERE items.spec = d.spec AND items.cum >= d.u), "
    "(SELECT max(item) FROM items WHERE items.spec = d.spec)) AS item FROM d"
)

RANDOM_INT_ACCURACY = (
    f"WITH req AS ({_requests(_ROWS_OK)}), "
    f"x AS (SELECT request_id, n, {_h(_SEED_I)} % 16777215 AS x FROM req, range(req.n) t(i)), "
    "truth AS (SELECT request_id, any_value(n)::BIGINT AS n, count(DISTINCT x)::BIGINT AS exact_distinct "
    "FROM x GROUP BY request_id), "
    + registers_ctes("x", "x", "request_id") + ", " + estimate_ctes() +
    ", fin AS (SELECT g, floor(corrected)::BIGINT AS classic_estimate FROM c) "
    "SELECT truth.request_id, n, exact_distinct, classic_estimate FROM truth JOIN fin ON fin.g = truth.request_id"
)
