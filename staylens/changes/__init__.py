"""Incremental listing and calendar updates: upserts and change history."""
