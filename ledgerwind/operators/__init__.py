"""Dataset-agnostic DataFrame operators. Each one handles heavily skewed keys."""
