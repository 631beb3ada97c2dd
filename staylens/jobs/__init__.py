"""End-to-end jobs for a scheduler to call. Each is idempotent: rerunning it does not duplicate data."""
