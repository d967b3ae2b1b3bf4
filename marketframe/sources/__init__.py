"""Sources and sinks: stored tables, landed files, the warehouse, messages."""
