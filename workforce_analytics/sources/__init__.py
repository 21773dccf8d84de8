"""Sources and sinks: catalog tables, SQL sources, the flattened star schema, table writers, curation and the shared work folder."""
