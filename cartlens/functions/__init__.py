"""Column-level functions shared by sources and operators."""

from cartlens.functions.numeric import lift_tier, round_half_even
from cartlens.functions.text import (
    UNICODE_WHITESPACE,
    clean_key,
    itemset_label,
    measure_or_one,
    parse_plain_number,
    text_measure_or_one,
    ustrip,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "clean_key",
    "itemset_label",
    "lift_tier",
    "measure_or_one",
    "parse_plain_number",
    "round_half_even",
    "text_measure_or_one",
    "ustrip",
]
