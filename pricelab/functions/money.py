"""Money formatting and price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def brl_label(amount: Column) -> Column:
    """Brazilian currency text, e.g. ``R$ 1.234,56``; null stays null.

    The amount is rounded half-up to cents first (``format_number`` alone
    rounds half-even), then the separators are swapped to the Brazilian
    convention.
    """
    cents = F.round(amount.cast("decimal(38,4)"), 2)
    return F.when(amount.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("R$ "), F.translate(F.format_number(cents, 2), ",.", ".,"))
    )


def percent_change(old: Column, new: Column) -> Column:
    """``(new - old) / old * 100`` as a double; null when ``old`` is zero."""
    old_d = old.cast("double")
    return F.when(old_d == 0, F.lit(None).cast("double")).otherwise(
        (new.cast("double") - old_d) / old_d * 100.0
    )


def round_half_up(value: Column, places: int, precision: int = 24) -> Column:
    """Round half-up (on the decimal value) and cast to ``decimal(precision, places)``."""
    return F.round(value.cast("decimal(38,18)"), places).cast(f"decimal({precision},{places})")
