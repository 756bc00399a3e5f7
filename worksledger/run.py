"""Metadata that identifies a pipeline run and is recorded on all of its output."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

MODES = ("full", "sample")


@dataclass(frozen=True)
class Run:
    """A single execution of pipeline stages. Sample mode reads only the first pages of each download."""

    mode: str = "full"
    sample_pages: int = 1
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.sample_pages < 1:
            raise ValueError("sample_pages must be at least 1")

    @property
    def run_id(self) -> str:
        """The UTC start time followed by a random token, so that IDs sort chronologically."""
        return f"{self.started_at.astimezone(UTC):%Y%m%dT%H%M%SZ}_{self.token}"

    @property
    def is_sample(self) -> bool:
        return self.mode == "sample"
