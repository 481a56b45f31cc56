"""NumPy kernels that the corpus operators run on each block or shard."""
