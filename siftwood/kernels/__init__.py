"""Vectorised kernels for a single batch, block or summary. The operators control which data Spark passes in."""
