"""Table sources and sinks: declared schemas, readers and writers."""
