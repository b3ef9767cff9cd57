"""Batch jobs that take input and output locations and chain sources and operators."""
