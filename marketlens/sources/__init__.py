"""Readers and writers: input tables, feed bodies, topics and the keyed table store."""
