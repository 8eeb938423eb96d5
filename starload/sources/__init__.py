"""Sources and sinks: landed tables, CSV and JSON files, staging tables, JDBC."""
