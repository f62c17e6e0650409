"""Column-expression helpers shared by the operators."""

from stockledger.functions.numeric import (
    exact,
    idiv,
    round_half_up,
    round_ratio,
    trunc_div,
)
from stockledger.functions.calendar import (
    date_attributes,
    parse_date_text,
    quarter_index,
    quarter_label,
    quarter_label_index,
)
from stockledger.functions.text import normalized_type

__all__ = [
    "exact",
    "idiv",
    "round_half_up",
    "round_ratio",
    "trunc_div",
    "date_attributes",
    "parse_date_text",
    "quarter_index",
    "quarter_label",
    "quarter_label_index",
    "normalized_type",
]
