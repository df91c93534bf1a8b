"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive for any past date, so state cannot be expired with a watermark. State is
therefore kept in stored tables rather than executor memory, and each micro-batch writes only its
changes. Every table records its last committed batch ID, which makes replays idempotent.
"""
