"""Structured Streaming jobs that incrementally update stored tables as extracts arrive.

Trips can arrive months late and must not be dropped, so a watermark could never evict operator state.
The jobs therefore keep their state in stored tables, and each micro-batch reads only the affected dates and
riders. Each job returns a ``DataStreamWriter``; set a trigger and start it, or pass it to ``run_available_now``.
"""
