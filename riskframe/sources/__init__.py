"""I/O for input tables, CSV files, output tables, reports and the shared working directory."""
