"""Column expressions shared by the operators.

Every function here returns a `Column` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from stocksight.functions.parse import (
    finite_double,
    lenient_double,
    strict_iso_date,
    to_sku,
)
from stocksight.functions.text import canon_code, clean_item_name, name_key
from stocksight.functions.numeric import round_half_away, safe_divide

__all__ = [
    "canon_code",
    "clean_item_name",
    "finite_double",
    "lenient_double",
    "name_key",
    "round_half_away",
    "safe_divide",
    "strict_iso_date",
    "to_sku",
]
