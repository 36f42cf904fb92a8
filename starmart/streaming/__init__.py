"""Structured Streaming loads: trip deliveries and completion notices applied as they arrive."""
