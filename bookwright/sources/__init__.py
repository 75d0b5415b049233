"""Readers for JSON Lines files, message streams and directories of Parquet tables."""
