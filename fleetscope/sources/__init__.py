"""Readers and writers: Parquet tables, landed CSV lines, wire messages and topics."""
