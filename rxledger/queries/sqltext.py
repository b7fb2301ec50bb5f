"""Small helpers for composing the DuckDB statements kept beside the jobs."""

from __future__ import annotations


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``, in the given order."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def round_ratio_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """``round(scale * num / den, places)`` half away from zero, exactly, as
    integer arithmetic; NULL when ``den`` is NULL or 0."""
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    unit = 10**places
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {unit} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {unit} END"
    )


def clean_sql(col: str, upper: bool = False) -> str:
    """Trim spaces, empty to NULL, optional full upper-casing (sharp s to SS)."""
    cleaned = f"nullif(trim({col}, ' '), '')"
    return f"upper(replace({cleaned}, 'ß', 'SS'))" if upper else cleaned


# A plain decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def number_sql(col: str, dtype: str) -> str:
    """A measure text parsed into ``dtype``, 0 for anything that is not a number."""
    t = f"trim({col}, ' ')"
    valid = f"regexp_full_match(coalesce({t}, ''), '{DECIMAL_PATTERN}')"
    if dtype == "DOUBLE":
        value = f"TRY_CAST({t} AS DOUBLE)"
        return f"CASE WHEN {valid} THEN coalesce({value}, 0) ELSE 0 END"
    places = 2 if dtype.startswith("DECIMAL") else 0
    value = f"TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), {places}) AS {dtype})"
    return f"CASE WHEN {valid} THEN coalesce({value}, 0) ELSE 0 END"
