"""Structured Streaming jobs over the telemetry topic: decoding, alerts, windows and live tables."""
