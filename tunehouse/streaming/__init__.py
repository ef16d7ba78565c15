"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive weeks late and must still be counted, so no job uses a watermark or keeps state on
the executors, where it would then grow without bound. State is stored in warehouse tables, and each
micro-batch reads and writes only the data it affects. Each job returns a ``DataStreamWriter``;
the caller chooses the trigger and starts it.
"""
