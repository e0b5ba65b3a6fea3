"""Sources and sinks: delivered tables, delimited feeds, CSV, JDBC, models and versioned tables."""
