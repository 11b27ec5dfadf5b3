"""Splitting packed lists and review text into items and tokens.

Both patterns are Java regular expressions evaluated by Spark's ``split``,
which keeps empty pieces (leading and trailing ones included) and gives one
empty piece for an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of packed lists ("A, B,C"): a comma and at most one following space.
LIST_SEPARATOR = ",[ ]|,"

# Separator of review words, alternatives tried left to right:
# non-letters then an apostrophe; an apostrophe then non-letters; a run of
# characters that are neither ASCII letters nor apostrophes.
TOKEN_SEPARATOR = "(([^a-zA-Z]+')|('[^a-zA-Z]+))|([^a-zA-Z']+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str) -> Column:
    """Items of a packed list; NULL stays NULL, '' gives one empty item."""
    return F.split(_col(c), LIST_SEPARATOR)


def split_tokens(c: Column | str) -> Column:
    """Word tokens of a text, empty ones included; NULL stays NULL."""
    return F.split(_col(c), TOKEN_SEPARATOR)
