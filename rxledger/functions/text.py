"""Text cleansing expressions.

``F.trim`` removes U+0020 only, which is the cleansing rule the warehouse
uses: tabs and other whitespace survive and make a value invalid later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, upper: bool = False) -> Column:
    """Trim spaces; an empty result becomes NULL; optionally upper-case.

    Upper-casing is full Unicode (``ß`` becomes ``SS``).
    """
    cleaned = F.nullif(F.trim(_col(c)), F.lit(""))
    return F.upper(cleaned) if upper else cleaned


def has_key(c: str | Column, what: str = "provider id") -> Column:
    """Whether a text id is present; one that is no plain integer fails the job.

    Blank and tab-padded ids fail too, so a bad input can never be silently
    staged.
    """
    return (
        F.when(_col(c).isNull(), F.lit(False))
        .when(F.trim(_col(c)).rlike(INTEGER_TEXT), F.lit(True))
        .otherwise(F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), _col(c), F.lit("'"))).cast("boolean"))
    )


def strict_key(c: str | Column, what: str = "provider id") -> Column:
    """Parse a text id (trimmed of spaces) as BIGINT; NULL stays NULL, anything else fails the job."""
    return F.when(has_key(c, what), F.trim(_col(c)).cast("bigint"))


def display_name(last: str | Column, first: str | Column, propagate_nulls: bool = False) -> Column:
    """``"last, first"``, skipping a NULL part; both NULL gives ``''``.

    With ``propagate_nulls`` any NULL part makes the whole name NULL instead,
    the other common reading of joining name parts.
    """
    if propagate_nulls:
        return F.concat(_col(last), F.lit(", "), _col(first))
    return F.concat_ws(", ", _col(last), _col(first))


def generic_flag(brand: str | Column, generic: str | Column) -> Column:
    """``'Y'`` when both names are non-NULL and equal, else ``'N'``."""
    return F.when(_col(brand) == _col(generic), F.lit("Y")).otherwise(F.lit("N"))
