"""Readers and writers: stream records, the lake, topics, the store and the
warehouse tables."""
