"""Readers and writers: input tables, label archives, approval files, exports and stored tables."""
