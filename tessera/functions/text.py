"""Text helpers.

Text in the source systems compares without regard to case or accents. Spark's ``UNICODE_CI_AI``
collation gives that equality for grouping, joins and windows; output spellings are chosen with
``min`` over the plain (binary, code-point ordered) string so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Unicode-aware edge whitespace, as Python's str.strip() removes it.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: str | Column) -> Column:
    """``c`` under a case- and accent-insensitive collation, for equality, grouping and partitioning."""
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def text_equals(c: str | Column, value: str) -> Column:
    """Case- and accent-insensitive equality with a literal; NULL stays NULL."""
    return ci_ai(c) == F.lit(value)


def byte_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes (``OCTET_LENGTH``), not characters."""
    return F.octet_length(_col(c))


def strip_edges(c: str | Column) -> Column:
    """Remove all leading and trailing whitespace (spaces, tabs, line ends, Unicode spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Strip edge whitespace and lower-case; NULL stays NULL."""
    return F.lower(strip_edges(c))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def format_id(prefix: str, c: str | Column, width: int = 3) -> Column:
    """Zero-padded label such as ``user_007``."""
    return F.format_string(f"{prefix}%0{width}d", _col(c))


def signed_label(c: str | Column, digits: int = 1) -> Column:
    """``x`` rounded to ``digits`` decimals as text, with a leading ``+`` when the rounded value is positive."""
    r = F.round(_col(c), digits)
    txt = F.format_number(r, digits)
    txt = F.regexp_replace(txt, ",", "")
    # format_number writes -0.0 for tiny negatives rounded to zero; show it as 0.0.
    txt = F.when(r == 0, F.format_string(f"%.{digits}f", F.lit(0.0))).otherwise(txt)
    return F.when(r.isNull(), F.lit(None)).when(r > 0, F.concat(F.lit("+"), txt)).otherwise(txt)
