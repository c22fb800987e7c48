"""Canonical company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact spellings that are merged into the canonical name of the same company.
# Matching is exact: other case or spacing passes through unchanged.
COMPANY_MERGES = {
    "Taxicab Insurance Agency Llc": "Taxicab Insurance Agency, LLC",
    "Top Cab": "Top Cab Affiliation",
}


def canonical_company(col: Column, merges: dict[str, str] | None = None) -> Column:
    """Replace merged spellings by their canonical name; NULL and others pass through."""
    merges = COMPANY_MERGES if merges is None else merges
    out = col
    for spelling, canonical in merges.items():
        out = F.when(col == F.lit(spelling), F.lit(canonical)).otherwise(out)
    return out
