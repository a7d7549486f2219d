"""Structured Streaming jobs.

Unless documented otherwise, jobs never drop late events, and their final output does not depend on
micro-batch boundaries. Each ``start_*`` function takes a checkpoint directory and an optional
trigger ``interval``. Without an interval, the query processes all available data and stops.
Restarting it with the same checkpoint resumes where it left off.
"""
