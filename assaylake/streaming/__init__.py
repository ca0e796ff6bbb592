"""Structured Streaming jobs. Each stores its tables and checkpoint in one output folder.

No job uses a watermark: results can arrive weeks late and mistyped sampling dates can be years in
the future, so any lateness threshold would drop valid results.
"""
