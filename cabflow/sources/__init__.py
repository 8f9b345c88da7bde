"""Sources and sinks: tables, CSV files, topics, the schema registry and result stores."""
