"""DuckDB SQL stating what the tally and register-dump jobs return (views named after the tables)."""

from keycount.plans.activity_sql import estimate_ctes

MERGED_UNMASKED_TALLIES = (
    "WITH masked AS (SELECT tally FROM key_tallies GROUP BY tally "
    "HAVING bool_and(coalesce(key = '***********', false))) "
    "SELECT key, sum(n)::BIGINT AS total FROM key_tallies WHERE tally NOT IN (SELECT tally FROM masked) GROUP BY key"
)

_FLAGGED = (
    "f AS (SELECT dump, split_part(dump, ':', 1) AS tenant, idx, rnk, "
    "coalesce(idx IS NOT NULL AND idx >= 0 AND idx < 16384 AND rnk IS NOT NULL AND rnk >= 1, false) AS ok "
    "FROM register_dumps)"
)


def _regs(group: str) -> str:
    return (
        f"regs AS (SELECT {group} AS g, idx, max(rnk) AS rnk FROM f WHERE ok GROUP BY {group}, idx "
        f"UNION ALL SELECT DISTINCT {group} AS g, NULL::INTEGER AS idx, NULL::INTEGER AS rnk FROM f)"
    )


DUMP_ESTIMATES = (
    f"WITH {_FLAGGED}, counts AS (SELECT dump, count(*) FILTER (WHERE ok)::BIGINT AS accepted_rows, "
    "count(*) FILTER (WHERE NOT ok)::BIGINT AS rejected_rows FROM f GROUP BY dump), "
    f"{_regs('dump')}, {estimate_ctes()}"
    "SELECT counts.dump, accepted_rows, rejected_rows, v AS empty_registers, floor(raw)::BIGINT AS raw_estimate, "
    "floor(corrected)::BIGINT AS corrected FROM counts JOIN c ON c.g = counts.dump"
)

TENANT_MERGED_DUMPS = (
    f"WITH {_FLAGGED}, names AS (SELECT tenant, count(DISTINCT dump)::BIGINT AS dumps FROM f GROUP BY tenant), "
    f"{_regs('tenant')}, {estimate_ctes()}"
    "SELECT names.tenant, dumps, v AS empty_registers, floor(corrected)::BIGINT AS corrected "
    "FROM names JOIN c ON c.g = names.tenant"
)

TALLY_COVERAGE = (
    "WITH masked AS (SELECT tally FROM key_tallies GROUP BY tally "
    "HAVING bool_and(coalesce(key = '***********', false))), "
    "pairs AS (SELECT DISTINCT tally, key FROM key_tallies WHERE tally NOT IN (SELECT tally FROM masked)), "
    "seen AS (SELECT DISTINCT user_key FROM activity) "
    "SELECT tally, count(*)::BIGINT AS keys, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen WHERE seen.user_key IS NOT DISTINCT FROM pairs.key))::BIGINT AS present, "
    "present / keys AS coverage FROM pairs GROUP BY tally"
)
