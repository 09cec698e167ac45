"""Inputs: message topics (Kafka, or captured files in the same layout) and the rule database."""
