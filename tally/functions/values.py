"""Value cleaning and the age rules shared by the coverage reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the cumulative age columns; MAIOR_80 is above the last.
AGE_BOUNDS = (18, 45, 60, 80)

# Disjoint age bands of the band variant: up to 18 (negatives included),
# 19-45, 46-60, 61-80, then over 80.
BAND_LABELS = ("18-", "19-45", "46-60", "61-80", "81+")

# Texts that the band variant's loader reads as a missing value.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan")

# Sex codes the reports accept as written.
SEX_CODES = ("F", "M")

FLAG_COLUMNS = ("ATE_18", "ATE_45", "ATE_60", "ATE_80", "MAIOR_80")
CUMULATIVE_COLUMNS = tuple(f"QTD_{c}" for c in FLAG_COLUMNS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_flags(age: Column | str, bounds=AGE_BOUNDS) -> dict[str, Column]:
    """Overlapping 0/1 flags ``ATE_b`` (age <= b) and ``MAIOR_last`` (age > last).

    A null age gives five zeros, so the row still makes its group exist.
    """
    a = _col(age)
    flags = {f"ATE_{b}": F.when(a <= b, 1).otherwise(0) for b in bounds}
    flags[f"MAIOR_{bounds[-1]}"] = F.when(a > bounds[-1], 1).otherwise(0)
    return flags


def age_band(age: Column | str, bounds=AGE_BOUNDS, labels=BAND_LABELS) -> Column:
    """First band whose inclusive upper bound holds, else the open top band.

    A null age stays null.
    """
    a = _col(age)
    expr = F.when(a <= bounds[0], labels[0])
    for b, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(a <= b, label)
    return expr.when(a > bounds[-1], labels[-1])


def band_sets(labels=BAND_LABELS, bounds=AGE_BOUNDS) -> dict[str, list[str]]:
    """Bands summed into each cumulative column: up to each bound, then the tail."""
    sets = {f"QTD_ATE_{b}": list(labels[: i + 1]) for i, b in enumerate(bounds)}
    sets[f"QTD_MAIOR_{bounds[-1]}"] = [labels[-1]]
    return sets


def is_missing_token(value: Column | str) -> Column:
    """Null, empty, or exactly one of the loader's null tokens."""
    v = _col(value)
    return v.isNull() | (v == "") | v.isin(*NULL_TOKENS)


def trimmed(value: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    return F.regexp_replace(_col(value), r"(?U)^\s+|\s+$", "")


def normalized_code(value: Column | str) -> Column:
    """Trimmed and upper-cased code text."""
    return F.upper(trimmed(value))


def normalized_sex(value: Column | str) -> Column:
    """Trimmed, upper-cased sex when that is F or M, else null."""
    n = normalized_code(value)
    return F.when(n.isin(*SEX_CODES), n)


def file_state(source_file: Column | str) -> Column:
    """State code in an extract file name: the text between the 2nd and 3rd underscore."""
    parts = F.split(_col(source_file), "_")
    return F.when(F.size(parts) >= 4, F.element_at(parts, 3))


def lookup_or_null(value: Column | str, mapping: dict[str, str]) -> Column:
    """The mapped value of an exactly matching key; any other key (null included) gives null.

    For mappings written in code (a handful of literals). Mappings that live
    in a table are joined instead, after aggregation (see ``plans.regions``).
    """
    pairs = [F.lit(x) for kv in sorted(mapping.items()) for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(value)) if pairs else F.lit(None).cast("string")


def lookup_or_self(value: Column | str, mapping: dict[str, str]) -> Column:
    """The mapped value of an exactly matching key; any other value is kept as written."""
    return F.coalesce(lookup_or_null(value, mapping), _col(value))
