"""Rerunnable batch jobs that read their input from storage and persist their output."""
