"""Data sources and sinks: stores, staged exports and staging folders."""
