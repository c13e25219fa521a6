"""Batch jobs that read an input and write files to an output directory."""
