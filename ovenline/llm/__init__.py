"""Text operators for preparing training corpora on Spark."""
