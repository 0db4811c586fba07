"""Dataset-agnostic DataFrame operators for profiling, features, models and metrics."""
