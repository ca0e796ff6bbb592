"""Guided search: answer user questions with read-only SQL over the dashboard view."""
