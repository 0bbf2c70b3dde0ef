"""Web access logs: traffic reports, error rates and the verified archive."""
