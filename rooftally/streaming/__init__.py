"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured. The caller chooses the
trigger: ``run_available_now`` processes the available input and stops, ``start()`` keeps running.
"""
