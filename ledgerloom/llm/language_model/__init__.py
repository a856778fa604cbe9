"""Score documents with a Katz backoff n-gram model trained on the corpus itself."""

from ledgerloom.llm.language_model.katz import KatzModel, katz_model

__all__ = ["KatzModel", "katz_model"]
