"""Fragments shared by the reference SQL (DuckDB) that documents several jobs."""


def latest(table: str, name: str = "latest") -> str:
    """CTE: the latest fetched version of each document."""
    return (f"{name} AS (SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)")


def ts(expr: str) -> str:
    """Shop date text to a timestamp; the offset is dropped; anything else is NULL."""
    return (f"(CASE WHEN regexp_matches(trim({expr}), "
            r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?$') "
            f"THEN try_strptime(substr(trim({expr}), 1, 19), '%Y-%m-%dT%H:%M:%S') END)")


def money(expr: str, default: str = "0") -> str:
    return f"coalesce(TRY_CAST(trim({expr}) AS DECIMAL(18,2)), {default})"


def email(expr: str) -> str:
    """Trimmed, lower-cased email; blank is NULL."""
    return f"nullif(lower(trim({expr})), '')"


def clean(expr: str) -> str:
    """Trimmed text; blank is NULL."""
    return f"nullif(trim({expr}, ' \t\n\r'), '')"
