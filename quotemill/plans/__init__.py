"""Jobs that modify stored tables. Each job is atomic and idempotent."""
