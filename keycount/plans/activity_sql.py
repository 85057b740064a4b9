"""DuckDB SQL stating what the exact activity jobs return (views named after the tables).

Used by the test suite to check the Spark jobs; each constant is named for what it computes.
"""

from keycount.functions import classic_hll as _hll

_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

DISTINCT_NON_NULL_USERS = "SELECT count(DISTINCT user_key)::BIGINT AS distinct_keys FROM activity"

ALL_ROWS = 'SELECT count(*)::BIGINT AS "Count" FROM activity'

DISTINCT_USERS_WITH_NULL = (
    "SELECT (count(DISTINCT user_key) + max(CASE WHEN user_key IS NULL THEN 1 ELSE 0 END))::BIGINT"
    " AS distinct_keys FROM activity"
)

ROWS_PER_USER = "SELECT user_key, count(*)::BIGINT AS n FROM activity GROUP BY user_key"

ROWS_PER_USER_MASKED = (
    "SELECT '***********' AS masked_key, count(*)::BIGINT AS n FROM activity GROUP BY user_key"
)

ROWS_PER_TENANT_USER = (
    "SELECT tenant, user_key, count(*)::BIGINT AS n FROM activity GROUP BY tenant, user_key"
)

FREQUENCY_HISTOGRAM = (
    "SELECT n AS occurrences, count(*)::BIGINT AS keys FROM "
    "(SELECT user_key, count(*)::BIGINT AS n FROM activity GROUP BY user_key) GROUP BY n"
)

KEY_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = '')::BIGINT AS empties, "
    f"count(DISTINCT {c})::BIGINT AS distinct_non_null, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_with_null "
    f"FROM activity"
    for c in ("tenant", "user_key", "account_id", "channel", "session_id")
)

USERS_ROLLUP = (
    "SELECT tenant, event_type, count(*)::BIGINT AS rows, count(DISTINCT user_key)::BIGINT AS distinct_users "
    "FROM activity GROUP BY ROLLUP (tenant, event_type)"
)

USERS_PER_TENANT_DAY = (
    f"SELECT tenant, {_DAY} AS day, count(*)::BIGINT AS rows, count(DISTINCT user_key)::BIGINT AS distinct_users "
    f"FROM activity GROUP BY ALL"
)


ROWS_PER_TENANT_EVENT_TYPE = (
    "SELECT tenant, event_type, count(*)::BIGINT AS rows FROM activity GROUP BY tenant, event_type"
)

ON_TIME_USERS_PER_TENANT_DAY = (
    f"SELECT tenant, {_DAY} AS day, count(DISTINCT user_key)::BIGINT AS distinct_users FROM activity "
    f"WHERE ingest_time <= event_time + INTERVAL 3 DAYS AND user_key IS NOT NULL GROUP BY ALL"
)

OBSERVED_ROWS = "SELECT count(*)::BIGINT AS rows FROM activity"

_ALPHA_M2_SCALED = repr(0.7213 / (1 + 1.079 / _hll.REGISTERS) * _hll.REGISTERS * _hll.REGISTERS * float(1 << 48))


def registers_ctes(source: str, key: str, group: str) -> str:
    """CTEs ``h, r, regs``: classic registers of ``key`` per ``group`` (as ``g``) over ``source``."""
    return (
        f"h AS (SELECT {group} AS g, ('0x' || substr(md5(CAST({key} AS VARCHAR)), 1, 8))::BIGINT AS h "
        f"FROM {source} WHERE {key} IS NOT NULL), "
        f"r AS (SELECT g, (h & 16383)::INTEGER AS idx, "
        f"(1 + bit_count(((((h >> 14) & 32767) | 32768) & -((((h >> 14) & 32767) | 32768))) - 1))::INTEGER AS rnk FROM h), "
        f"regs AS (SELECT g, idx, max(rnk)::INTEGER AS rnk FROM r GROUP BY g, idx "
        f"UNION ALL SELECT {group} AS g, NULL::INTEGER, NULL::INTEGER FROM {source} GROUP BY {group} "
        f"HAVING count({key}) = 0) "
    )


def estimate_ctes(regs: str = "regs") -> str:
    """CTEs ``est, e, c``: empty registers ``v``, ``raw`` and ``corrected`` estimates per ``g``."""
    return (
        f"est AS (SELECT g, (16384 - count(idx))::BIGINT AS v, "
        f"sum(CASE WHEN rnk <= 48 THEN (1::BIGINT << (48 - rnk)) ELSE 0 END)::BIGINT AS hi, "
        f"sum(CASE WHEN rnk > 48 AND rnk <= 96 THEN (1::BIGINT << (96 - rnk)) ELSE 0 END)::BIGINT AS lo "
        f"FROM {regs} GROUP BY g), "
        f"e AS (SELECT g, v, {_ALPHA_M2_SCALED} / (CAST(hi + v * (1::BIGINT << 48) AS DOUBLE) "
        f"+ CAST(lo AS DOUBLE) / {float(1 << 48)!r}) AS raw FROM est), "
        f"c AS (SELECT g, v, raw, CASE WHEN raw < {2.5 * 16384!r} AND v > 0 THEN 16384.0 * ln(16384.0 / CAST(v AS DOUBLE)) "
        f"WHEN raw > {float(1 << 32) / 30.0!r} THEN CASE WHEN raw >= {float(1 << 32)!r} THEN NULL "
        f"ELSE {-float(1 << 32)!r} * ln(1.0 - raw / {float(1 << 32)!r}) END ELSE raw END AS corrected FROM e) "
    )


USER_REGISTERS_PER_TENANT = "WITH " + registers_ctes("activity", "user_key", "tenant") + (
    "SELECT g AS tenant, idx, rnk FROM regs"
)

RAW_ESTIMATE_PER_TENANT = "WITH " + registers_ctes("activity", "user_key", "tenant") + ", " + estimate_ctes() + (
    "SELECT g AS tenant, v AS empty_registers, floor(raw)::BIGINT AS raw_estimate FROM c"
)

CORRECTED_ESTIMATE_PER_TENANT = "WITH " + registers_ctes("activity", "user_key", "tenant") + ", " + estimate_ctes() + (
    "SELECT g AS tenant, floor(corrected)::BIGINT AS corrected FROM c"
)

COUNT_UNIQUES_EXACT = (
    "SELECT 'exact' AS technique, (count(DISTINCT user_key) + max(CASE WHEN user_key IS NULL THEN 1 ELSE 0 END))::BIGINT"
    " AS result FROM activity"
)

_FOLDED = "lower(regexp_replace(user_key, '^\\s+|\\s+$', '', 'g'))"
SPELLING_VARIANTS = (
    f"SELECT CASE WHEN regexp_extract({_FOLDED}, '^u0*([0-9]+)$', 1) <> '' "
    f"THEN 'u' || regexp_extract({_FOLDED}, '^u0*([0-9]+)$', 1) ELSE {_FOLDED} END AS canonical_key, "
    "count(DISTINCT user_key)::BIGINT AS spellings, count(*)::BIGINT AS rows "
    "FROM activity WHERE user_key IS NOT NULL GROUP BY canonical_key"
)

_DELAY = "(epoch_us(ingest_time) - epoch_us(event_time))"
LATE_ARRIVALS = (
    f"SELECT tenant, {_DAY} AS day, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {_DELAY} > 259200000000)::BIGINT AS too_late, "
    f"count(*) FILTER (WHERE {_DELAY} < 0)::BIGINT AS ingested_early, "
    f"floor(max({_DELAY}) / 1000000)::BIGINT AS max_delay_seconds FROM activity GROUP BY ALL"
)

_WEEK = "date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE"
WEEKLY_RETENTION = (
    f"WITH w AS (SELECT DISTINCT tenant, user_key, {_WEEK} AS week FROM activity WHERE user_key IS NOT NULL), "
    "f AS (SELECT tenant, user_key, min(week) AS cohort_week FROM w GROUP BY ALL), "
    "c AS (SELECT tenant, cohort_week, count(*) AS cohort_users FROM f GROUP BY ALL), "
    f"g AS (SELECT c.*, unnest(range(((SELECT max({_WEEK}) FROM activity) - cohort_week) // 7 + 1)) AS later FROM c), "
    "a AS (SELECT tenant, cohort_week, (week - cohort_week) // 7 AS later, count(*) AS n "
    "FROM w JOIN f USING (tenant, user_key) GROUP BY ALL) "
    "SELECT tenant, cohort_week, later::INT AS weeks_later, cohort_users, coalesce(n, 0) AS active_users, "
    "coalesce(n, 0) / cohort_users AS retention FROM g LEFT JOIN a USING (tenant, cohort_week, later)"
)

USER_OVERLAP = (
    "WITH u AS (SELECT DISTINCT tenant, user_key FROM activity), "
    "t AS (SELECT tenant, count(user_key) AS n FROM u GROUP BY tenant), "
    "s AS (SELECT a.tenant AS ta, b.tenant AS tb, count(*) AS n FROM u a JOIN u b USING (user_key) "
    "WHERE a.tenant < b.tenant GROUP BY ALL) "
    "SELECT a.tenant AS tenant_a, b.tenant AS tenant_b, coalesce(s.n, 0) AS shared_users, "
    "a.n + b.n - coalesce(s.n, 0) AS all_users, coalesce(s.n, 0) / nullif(a.n + b.n - coalesce(s.n, 0), 0) AS overlap "
    "FROM t a JOIN t b ON a.tenant < b.tenant LEFT JOIN s ON s.ta = a.tenant AND s.tb = b.tenant"
)

PEOPLE_BEHIND_KEYS = (
    "WITH RECURSIVE k AS (SELECT DISTINCT user_key, account_id FROM activity WHERE user_key <> ''), "
    "m AS (SELECT account_id, min(user_key) AS first FROM k WHERE account_id IS NOT NULL GROUP BY account_id), "
    "l AS (SELECT DISTINCT user_key AS a, first AS b FROM k JOIN m USING (account_id)), "
    "e AS (SELECT a, b FROM l UNION SELECT b, a FROM l), "
    "r(a, b) AS (SELECT DISTINCT user_key, user_key FROM k UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a), "
    "p AS (SELECT a AS user_key, min(b) AS person FROM r GROUP BY a) "
    "SELECT p.user_key, person, count(DISTINCT x.user_key) AS person_keys, count(DISTINCT account_id) AS person_accounts "
    "FROM p JOIN (SELECT person, k.* FROM k JOIN p USING (user_key)) x USING (person) GROUP BY p.user_key, person"
)

_SWEEP_KEYS = "SELECT DISTINCT ('0x' || substr(md5(user_key), 1, 8))::BIGINT AS h, user_key FROM activity WHERE user_key IS NOT NULL"
SETTINGS_SWEEP = (
    f"WITH k AS ({_SWEEP_KEYS}), s AS (SELECT p, unnest([15, 32 - p]) AS r FROM (SELECT unnest(range(4, 17)) AS p)), "
    "w AS (SELECT p, r, h % (1 << p) AS idx, (h >> p) % (1 << r) AS w FROM k CROSS JOIN s), "
    "g AS (SELECT p, r, idx, max(CASE WHEN w = 0 THEN r + 1 ELSE 1 + bit_count((w & -w) - 1) END) AS rnk FROM w GROUP BY ALL), "
    "e AS (SELECT p, r, (1 << p)::DOUBLE AS m, (1 << p) - count(*) AS v, sum(pow(2.0, -rnk)) + (1 << p) - count(*) AS total "
    "FROM g GROUP BY p, r), "
    "a AS (SELECT *, CASE p WHEN 4 THEN 0.673 WHEN 5 THEN 0.697 WHEN 6 THEN 0.709 ELSE 0.7213 / (1 + 1.079 / m) END * m * m / total AS raw FROM e), "
    "f AS (SELECT p, r, (SELECT count(*) FROM k) AS exact, floor(CASE WHEN raw < 2.5 * m AND v > 0 THEN m * ln(m / v) "
    "WHEN raw > 4294967296.0 / 30 THEN CASE WHEN raw < 4294967296.0 THEN -4294967296.0 * ln(1 - raw / 4294967296.0) END "
    "ELSE raw END)::BIGINT AS estimate FROM a) "
    "SELECT p::INT AS index_bits, r::INT AS rank_bits, exact, estimate, (estimate - exact) / nullif(exact, 0) AS rel_error FROM f"
)

BYTES_PER_ACCOUNT = "SELECT account_id, coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM activity GROUP BY account_id"

PSEUDONYMISED_ROWS = (
    "SELECT event_id, event_time, ingest_time, tenant, sha256('demo-secret:user:' || user_key) AS user_ref, "
    "sha256('demo-secret:account:' || account_id) AS account_ref, event_type, channel, bytes FROM activity"
)
