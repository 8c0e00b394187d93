"""Structured Streaming jobs that read from landing folders.

Each job takes its data paths and a ``checkpoint`` folder and returns the started query. It triggers
every three hours or, with ``drain``, processes the available data and stops. Restarting from the
same checkpoint resumes without losing or duplicating rows. ``batch_bytes`` splits a backlog into
micro-batches of about that size; jobs that require ordered input then require ordered files too.
"""
