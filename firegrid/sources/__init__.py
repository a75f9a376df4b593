"""Sources and sinks: stored tables, raw files, HTTP, object landing and JDBC."""
