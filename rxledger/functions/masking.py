"""Role-dependent column masking.

A masked column shows its stored value only to privileged roles. Every other
role, an unknown or missing one included, sees a fixed redaction text, even
where the stored value is NULL. The role is a plain argument, so with a
literal role Catalyst folds the condition away and filters placed above the
masked projection can only ever see the redaction text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that read protected names in clear, and the text everyone else sees.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "DATA_ENGINEER")
REDACTION_TEXT = "***[REDACTED PHI - HIPAA MASKED]***"


def mask_column(
    c: str | Column,
    role: str | None,
    allowed: Iterable[str] = PRIVILEGED_ROLES,
    token: str = REDACTION_TEXT,
) -> Column:
    """The value for an allowed role (exact text), else ``token``."""
    col = F.col(c) if isinstance(c, str) else c
    if role is not None and role in tuple(allowed):
        return col
    return F.lit(token).cast("string")


def apply_masks(df: DataFrame, policies: dict[str, Iterable[str]], role: str | None,
                token: str = REDACTION_TEXT) -> DataFrame:
    """Replace each policy column with its masked form, keeping column order.

    ``policies`` maps a column name to the roles allowed to read it.
    """
    return df.withColumns({name: mask_column(name, role, allowed, token) for name, allowed in policies.items()})
