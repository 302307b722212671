"""Sources and sinks: trip files, catalog tables, CSV folders, JDBC and scratch space."""
