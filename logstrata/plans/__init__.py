"""Batch jobs for building the layers, applying incremental loads and maintaining stored tables."""
