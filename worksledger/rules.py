"""Business rules that can be configured per deployment without changing job code."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path


@dataclass(frozen=True)
class Rules:
    """Thresholds and labels used by the load jobs. All ranges are inclusive."""

    # Approximate national bounding box in degrees, and the valid progress range in percent.
    latitude_range: Sequence[float] = (4.0, 22.0)
    longitude_range: Sequence[float] = (116.0, 127.0)
    progress_range: Sequence[int] = (0, 100)

    # A place is a city or municipality if its level contains one of these words.
    town_levels: Sequence[str] = ("city", "municipality", "town")

    # Grid resolution for spatial matching. A finer grid is larger, but speeds up point lookups.
    map_cells_per_degree: int = 32

    # Default category for flood-control contracts that have none in the primary feed.
    flood_category: str = "Flood Control and Drainage"

    # A download that declares more pages than this is treated as runaway pagination.
    max_pages: int = 10_000

    # Place register: release label, number of rows to scan for the header, and an optional exact
    # file name that overrides the default name-based workbook selection.
    register_release: str = "2Q 2026 as of 2026-06-30"
    header_search_rows: int = 25
    workbook_name: str | None = None

    # Census year and the minimum row count of a complete national response.
    census_year: int = 2024
    min_national_census_rows: int = 40_000

    # URL for each source kind, recorded on Bronze rows. Defaults to the source's landing path.
    source_urls: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Rules:
        """Load rules from a JSON object whose entries override the matching defaults."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_RULES = Rules()
