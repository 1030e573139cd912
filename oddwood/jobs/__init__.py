"""Batch jobs that read input files and produce reports and output tables."""
