"""Read-only reports for compliance, operations and dashboards."""
