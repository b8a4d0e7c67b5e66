"""Text clean-up the producer intends but does not always do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_line(text: Column) -> Column:
    """Every line break (CR LF, LF or CR) becomes ', '; nothing else changes."""
    return F.regexp_replace(text, r"\r\n|\n|\r", ", ")


def capitalize(text: Column) -> Column:
    """First character upper case, the rest lower case, by Unicode rules."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))
