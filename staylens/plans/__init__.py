"""Transformations from raw extracts to cleaned, scored and enriched tables."""
