"""Metrics for dashboards and analysts, computed from warehouse rows."""
