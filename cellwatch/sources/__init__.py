"""Readers and writers: stored tables, daily TSV files, location lists,
topics (Kafka or file-backed) and the detector store."""
