"""The star schema: its catalog, dimensions, facts and reporting views."""
