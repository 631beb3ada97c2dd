"""Geospatial analysis of listings. Results are exact and avoid all-pairs comparisons in dense areas."""
