"""Bag-of-words feature extraction and the holdout split for the contract models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions.text import comparable_text, content_hash

# Fields known at award time. Dates, payments and progress would cause target leakage.
AWARD_FIELDS = (
    "category",
    "program_name",
    "source_of_funds",
    "contractor",
    "reported_region",
    "deo",
)

# Budgets are binned on a log scale at several resolutions, so unit errors cannot skew a linear coefficient.
BUDGET_BINS_PER_DECADE = (1, 3, 8)


def is_holdout() -> Column:
    """Return true for a deterministic 25% of contracts, selected by the first hex digit of the id hash."""
    return content_hash("contract_id") < "4"


def description_terms() -> Column:
    """Tokenize the full description into distinct uppercase words."""
    words = F.regexp_extract_all(F.upper("description"), F.lit(r"\p{L}{2,}"), 0)
    return F.coalesce(F.array_distinct(words), F.array())


def award_terms() -> Column:
    """Return the description tokens plus a ``name=value`` term for each other feature known at award time."""
    features = {name: F.col(name) for name in AWARD_FIELDS}
    features |= {
        "contractor": comparable_text("contractor"),
        "joint_venture": F.col("contractor").contains("/"),
    }
    features |= {
        f"budget_{bins}": F.floor(F.log10("reported_budget") * bins)
        for bins in BUDGET_BINS_PER_DECADE
    }
    terms = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return F.concat(F.array(*terms), description_terms())
