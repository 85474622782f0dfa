"""Structured Streaming jobs over the inbound, report and contribution tables.

Each job reads its table as a file stream, keeps its progress (and any state)
in a checkpoint below the working folder, and writes to an exactly-once sink,
so a stop and restart neither loses nor repeats rows. The ``run_*`` helpers
process everything available and stop (``availableNow``).
"""
