"""DataFrame -> DataFrame steps of billing and reconciliation."""
