"""Cluster telemetry: converts raw payloads into labelled samples, rates, alerts and forecasts."""
