"""Line-level deduplication using an exact set-similarity join."""

from ledgerloom.llm.line_dedup.join import remove_repeated_lines

__all__ = ["remove_repeated_lines"]
