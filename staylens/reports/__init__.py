"""Reports on ETL runs, the market, and its listings, nights and guests."""
