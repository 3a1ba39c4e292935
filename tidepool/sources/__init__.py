"""Sources and sinks: landed logs, relational tables, documents, generators."""
