"""Pages of nested user records: validation, quarantine and the current user directory."""
