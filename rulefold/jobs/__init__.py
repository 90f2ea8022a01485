"""Batch jobs: each runs operators end to end and commits its output to a target folder."""
