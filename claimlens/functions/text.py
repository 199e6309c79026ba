"""Text expressions used by cleaning and matching, all built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name. A NULL part is left out together with
    its space, two NULL parts give '' and the result is never NULL."""
    return F.concat_ws(" ", _col(first), _col(last))


def token_count(c: Column | str, separator: str = " ") -> Column:
    """Number of pieces when a text is split at every single separator.

    Empty pieces count: '' gives 1, a doubled or trailing separator adds one,
    and a repeated token counts each time. NULL gives NULL.
    """
    return F.array_size(F.split(_col(c), _regex_literal(separator), -1))


def distinct_tokens(c: Column | str, separator: str = " ") -> Column:
    """The distinct non-empty pieces of a text split at a separator; NULL for NULL."""
    pieces = F.split(_col(c), _regex_literal(separator), -1)
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def strip_white_space(c: Column | str) -> Column:
    """Removes leading and trailing white space of any kind (space, tab, CR, LF)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_key(c: Column | str) -> Column:
    """A join key that ignores letter case and surrounding white space.
    Accented letters are upper-cased, not folded."""
    return F.upper(strip_white_space(c))


def has_non_ascii(c: Column | str) -> Column:
    """True when a text holds a character above U+007F."""
    return _col(c).rlike(r"[^\x00-\x7F]")


def has_surrounding_white_space(c: Column | str) -> Column:
    """True when a text starts or ends with white space."""
    return _col(c).rlike(r"^\s|\s$")


def _regex_literal(text: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
