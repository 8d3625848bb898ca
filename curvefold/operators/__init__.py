"""DataFrame operators for profiling, resampling, model search and feature selection."""
