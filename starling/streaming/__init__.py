"""Structured Streaming jobs that keep warehouse tables current from the activity feeds.

Each job reads a feed as a stream of files, checkpoints its progress and
state, and can be stopped and restarted on the same checkpoint without lost
or repeated updates. Run with ``trigger(availableNow=True)`` to process what
has arrived and stop, or with a processing-time trigger to run continuously.
"""
