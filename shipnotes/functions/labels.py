"""Label array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_names(labels: Column | str) -> Column:
    """Distinct non-null label names, byte-exact and sorted; empty for a null array."""
    c = F.col(labels) if isinstance(labels, str) else labels
    names = F.transform(F.coalesce(c, F.array()), lambda x: x["name"])
    return F.array_sort(F.array_distinct(F.array_compact(names)))


def has_label(labels: Column | str, name: str) -> Column:
    """True when the (non-null, null-free) label array holds ``name`` exactly."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.array_contains(c, F.lit(name))


def has_any_label(labels: Column | str, names: list[str] | tuple[str, ...]) -> Column:
    """True when the label array holds any of ``names``; two hits count once."""
    c = F.col(labels) if isinstance(labels, str) else labels
    if not names:
        return F.lit(False)
    return F.arrays_overlap(c, F.array(*[F.lit(n) for n in names]))
