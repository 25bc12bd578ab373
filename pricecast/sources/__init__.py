"""Readers and writers: observation tables, CSV deliveries, message topics."""
