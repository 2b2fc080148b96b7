"""Audit sampling and anomaly detection."""
