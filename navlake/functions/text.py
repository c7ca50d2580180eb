"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space including Unicode space separators such as the no-break space.
SPACE_RUN = r"[\s\p{Zs}]+"
EDGE_SPACE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_spaces(c) -> Column:
    """Trim and collapse runs of white space (Unicode spaces included) to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), EDGE_SPACE, ""), SPACE_RUN, " ")


def fund_house_key(c) -> Column:
    """Grouping key for fund-house spellings.

    Trimmed, spaces collapsed, upper-cased, and a final ``MF`` abbreviation
    spelled out, so that "Alderbank MF" and "alderbank mutual fund " meet.
    """
    return F.regexp_replace(F.upper(squash_spaces(c)), " MF$", " MUTUAL FUND")


def category_label(c) -> Column:
    """A category text trimmed of surrounding spaces."""
    return F.trim(_col(c))
