"""Column expressions that give the claim data its meaning."""
from claimlens.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_or_null,
    first_integer,
    is_malformed_number,
    plain_decimal_text,
)
from claimlens.functions.text import (
    distinct_tokens,
    full_name,
    has_non_ascii,
    has_surrounding_white_space,
    normalized_key,
    strip_white_space,
    token_count,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_or_null",
    "distinct_tokens",
    "first_integer",
    "full_name",
    "has_non_ascii",
    "has_surrounding_white_space",
    "is_malformed_number",
    "normalized_key",
    "plain_decimal_text",
    "strip_white_space",
    "token_count",
]
