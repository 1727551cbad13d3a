"""Text rules: title case, label normalisation, expense categories, salary bands, regional rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """First letter of each space-separated word upper-case, the rest lower-case; spaces kept."""
    return F.initcap(c)


def normalize_label(c: Column) -> Column:
    """Strip leading/trailing spaces, then title-case. Inner spaces and synonyms stay."""
    return F.initcap(F.trim(c))


# Expense labels folded into another category; all other labels are their own category.
EXPENSE_SYNONYMS = {"Bonus": "Commission", "Infra": "Infrastructure", "Support": "Customer Support"}


def expense_category(normalized: Column) -> Column:
    out = normalized
    for label, category in EXPENSE_SYNONYMS.items():
        out = F.when(normalized == label, F.lit(category)).otherwise(out)
    return out


# Salary band by role, in thousands: the first substring found in the role (ignoring case) wins.
SALARY_BANDS = [
    ("associate", 50, 80),
    ("manager", 140, 200),
    ("senior", 110, 160),
    ("lead", 110, 160),
    ("coordinator", 75, 105),
    ("executive", 70, 110),
    ("specialist", 80, 120),
]
DEFAULT_BAND = (60, 100)


def salary_band(role: Column, bound: str) -> Column:
    """``bound='min'`` or ``'max'`` of the role's band, in currency units."""
    idx = 1 if bound == "min" else 2
    low = F.lower(role)
    out = None
    for band in SALARY_BANDS:
        cond = low.contains(band[0])
        val = F.lit(band[idx] * 1000).cast("long")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    default = F.lit(DEFAULT_BAND[idx - 1] * 1000).cast("long")
    return out.otherwise(default)


# Regional cost multipliers for region ids 1 to 6; any other region (or null) uses 1.0.
REGIONAL_MULTIPLIERS = {1: "0.85", 2: "1.15", 3: "1.20", 4: "1.10", 5: "0.90", 6: "0.80"}
DEFAULT_MULTIPLIER = "1.0"


def regional_multiplier_text(region_id: Column) -> Column:
    """Multiplier as exact decimal text, for exact arithmetic."""
    out = None
    for rid, m in REGIONAL_MULTIPLIERS.items():
        cond = region_id == rid
        out = F.when(cond, F.lit(m)) if out is None else out.when(cond, F.lit(m))
    return out.otherwise(F.lit(DEFAULT_MULTIPLIER))
