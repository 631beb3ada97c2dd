"""Sources and sinks: CSV extracts, files, catalog tables, databases and scratch space."""
