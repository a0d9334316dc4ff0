"""Small SQL text helpers for the DuckDB statements that state what queries return.

Each query module keeps, beside its DataFrame code, a SQL constant over the raw
tables (registered as views named titles, ratings, people, rating_updates and
tsv_lines). The tests run those statements in DuckDB and compare the rows with
the Spark results. These helpers spell the shared rules once.
"""

from __future__ import annotations

# The missing-value marker, a backslash and a capital N, written portably.
MARKER = "(chr(92) || 'N')"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} = {MARKER})"


def present(c: str) -> str:
    return f"(CASE WHEN NOT {missing(c)} THEN {c} END)"


def parse_int(c: str, sql_type: str = "INTEGER") -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"


def parse_rating(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}(\\.[0-9])?') THEN TRY_CAST({t} AS DECIMAL(3,1)) END)"


def parse_flag(c: str) -> str:
    return f"(CASE WHEN {c} = '1' THEN true WHEN {c} = '0' THEN false END)"


def decade(y: str) -> str:
    return f"CAST({y} - {y} % 10 AS INTEGER)"


def split_list(c: str) -> str:
    return f"(CASE WHEN NOT {missing(c)} THEN string_split({c}, ',') END)"


def tenths(r: str) -> str:
    return f"CAST({r} * 10 AS BIGINT)"


def mean(r: str) -> str:
    """Exact mean of one-decimal ratings as a double."""
    s, n = f"sum({tenths(r)})", f"count({r})"
    return f"(CASE WHEN {n} > 0 THEN CAST({s} AS DOUBLE) / CAST({n} * 10 AS DOUBLE) END)"


def rounded_mean(r: str) -> str:
    """Exact mean rounded half up to two decimals."""
    s, n = f"sum({tenths(r)})", f"count({r})"
    return f"(CASE WHEN {n} > 0 THEN CAST((20 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 END)"


def pct(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} > 0 THEN CAST(100 * {part} AS DOUBLE) / CAST({whole} AS DOUBLE) END)"


def pct_text(part: str, whole: str) -> str:
    t = f"((2000 * {part} + {whole}) // (2 * {whole}))"
    return (
        f"(CASE WHEN 100 * {part} <= 3 * {whole} THEN '' "
        f"ELSE CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) || '%' END)"
    )


def with_(ctes: dict[str, str], body: str) -> str:
    """A statement with the given common table expressions, in order."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
