"""Structured Streaming jobs: default labels, default rates, request counts and request scoring.

Each job keeps its progress and operator state in a checkpoint folder and
writes results idempotently, so a stopped job restarts where it left off
without losing or double-counting rows.
"""
