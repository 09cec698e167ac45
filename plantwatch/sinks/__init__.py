"""Outputs: message topics, quarantine and result tables, and text archives."""
