"""Batch job entry points for schedulers, parameterized by input and output paths."""
