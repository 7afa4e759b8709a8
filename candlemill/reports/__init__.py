"""Reporting datasets for analysts and dashboards."""
