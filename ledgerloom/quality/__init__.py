"""Data quality: declarative tests, source freshness, expected rows and schema drift."""

from ledgerloom.quality.expected_rows import expected_row_check
from ledgerloom.quality.freshness import source_freshness
from ledgerloom.quality.report import source_quality_report

__all__ = ["expected_row_check", "source_freshness", "source_quality_report"]
