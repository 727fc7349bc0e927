"""Micro-batch jobs: idempotent per-batch sinks, state, and job storage."""
