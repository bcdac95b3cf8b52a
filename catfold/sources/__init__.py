"""Reading the snapshot and database tables and writing versioned tables and CSV files."""
