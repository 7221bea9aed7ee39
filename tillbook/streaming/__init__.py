"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function watches an inbox folder and incrementally updates tables in an output
folder. Its counterpart without the prefix replays a stored table through the stream in several
micro-batches and returns the final result, which is useful for backfills and testing.
"""
