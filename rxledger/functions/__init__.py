"""Column expressions built only from ``pyspark.sql.functions``."""

from rxledger.functions.text import clean_text, display_name, generic_flag, strict_key
from rxledger.functions.numeric import exact_round_ratio, safe_number
from rxledger.functions.masking import REDACTION_TEXT, PRIVILEGED_ROLES, mask_column

__all__ = [
    "clean_text",
    "display_name",
    "generic_flag",
    "strict_key",
    "exact_round_ratio",
    "safe_number",
    "REDACTION_TEXT",
    "PRIVILEGED_ROLES",
    "mask_column",
]
