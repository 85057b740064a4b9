"""DuckDB SQL stating what the address jobs return (``regexp_full_match`` is a whole-string match)."""

from keycount.functions.email import EMAIL_PATTERN

# The same grammar without the \A and \z anchors, which a whole-string match implies.
_GRAMMAR = EMAIL_PATTERN[2:-2]
_VALID = f"coalesce(regexp_full_match(col2, '{_GRAMMAR.replace(chr(39), chr(39) * 2)}'), false)"
_PROVIDER = "(contains(col2, 'microsoft.com') OR contains(col2, 'outlook.com') OR contains(col2, 'hotmail.com'))"

ADDRESS_VALIDITY = f"SELECT col1, col2, col3, {_VALID} AS is_valid FROM contacts"

ADDRESS_LABEL = (
    f"SELECT col1, col2, col3, CASE WHEN {_VALID} THEN 'Valid' ELSE 'Invalid' END AS \"Valid\" FROM contacts"
)

VALID_ADDRESSES = f"SELECT col1, col2, col3 FROM contacts WHERE {_VALID}"

PROVIDER_SUBSTRING_ROWS = f"SELECT col1, col2, col3 FROM contacts WHERE coalesce({_PROVIDER}, false)"

SQL_LABEL = f"SELECT col2, CASE WHEN {_VALID} THEN 'Valid' ELSE 'Invalid' END AS label FROM contacts"

KEPT_ADDRESSES = f"SELECT col1, col2, col3 FROM contacts WHERE {_VALID} AND coalesce({_PROVIDER}, false)"

ADDRESS_OUTCOME = (
    f"SELECT col1, col2, col3, CASE WHEN NOT {_VALID} THEN 'invalid' "
    f"WHEN coalesce({_PROVIDER}, false) THEN 'kept' ELSE 'other' END AS outcome FROM contacts"
)

PROVIDER_COUNTS = (
    "SELECT p.provider, count(c.col2)::BIGINT AS kept_rows, count(DISTINCT c.col2)::BIGINT AS distinct_addresses, "
    "count(DISTINCT c.col1)::BIGINT AS distinct_users FROM "
    "(VALUES ('microsoft.com'), ('outlook.com'), ('hotmail.com')) p(provider) "
    f"LEFT JOIN (SELECT * FROM contacts WHERE {_VALID}) c ON contains(c.col2, p.provider) GROUP BY p.provider"
)

ALL_ADDRESS_ROWS = "SELECT col1, col2, col3 FROM contacts"
