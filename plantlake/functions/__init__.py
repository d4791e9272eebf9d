"""Shared SQL expression builders: strict parsing, reading validation and ``timestamp_ntz`` arithmetic."""
