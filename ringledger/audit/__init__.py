"""Job registries, audit logs and job health reports."""
