"""Readers and writers: dump lines, the revision feed, rank state and ranking text."""
