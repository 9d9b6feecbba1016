"""Readers and writers: input tables, text exchange formats, snapshots, sinks."""
