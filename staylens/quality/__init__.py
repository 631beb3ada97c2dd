"""Data quality: profiles, audits, quarantines and constraint checks."""
