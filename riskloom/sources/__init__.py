"""Data sources and sinks: named inputs, partner CSV files and outputs."""
