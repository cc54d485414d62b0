"""Readers for input tables and exports, and sinks for reports and logs."""
