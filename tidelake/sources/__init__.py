"""Readers for landed topics, feed frames, sheet exports, snapshots and lake tables."""
