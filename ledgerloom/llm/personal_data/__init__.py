"""PII detection by weak supervision: a classifier is trained on labeling function votes."""

from ledgerloom.llm.personal_data.labelers import KINDS
from ledgerloom.llm.personal_data.spans import find_personal_data

__all__ = ["KINDS", "find_personal_data"]
