"""Category path parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_levels(path: Column) -> list[Column]:
    """``level1..level3`` of a raw category path.

    Leading and trailing slashes are stripped and the rest is split on ``/``;
    missing levels are null and deeper levels are dropped.  ``'/'`` gives
    ``level1 = ''`` and an empty middle level stays ``''``.  Case and spaces
    are kept.
    """
    parts = F.split(F.regexp_replace(path, r"^/+|/+$", ""), "/", -1)
    return [F.get(parts, i).alias(f"level{i + 1}") for i in range(3)]
