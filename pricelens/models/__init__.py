"""Machine learning models. Results are deterministic regardless of input partitioning."""
