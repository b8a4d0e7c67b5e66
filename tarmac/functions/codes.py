"""Coded ride attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation reason id meaning "no reason given".
NO_REASON_ID = 4


def cancellation_code(is_cancelled: Column, reason_id: Column) -> Column:
    """A cancelled ride keeps its reason id (NULL stays NULL); any other gets 4."""
    return F.when(is_cancelled.eqNullSafe(F.lit(True)), reason_id).otherwise(F.lit(NO_REASON_ID).cast("long"))
