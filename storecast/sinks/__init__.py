"""Writers: snapshots, run landings, CSV files and versioned tables."""
