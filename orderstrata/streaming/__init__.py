"""Structured Streaming jobs that keep an environment's ``live_*`` tables up to date.

Corrections can arrive months late, so no job uses a watermark. Late rows are never dropped, and the
final tables are independent of arrival order, micro-batch boundaries and restarts.
"""
