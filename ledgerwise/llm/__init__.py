"""Text and embedding operators that prepare training corpora on Spark."""
