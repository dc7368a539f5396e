"""Sources and sinks: dump files, archived snapshots, bulk-loader chunks, stored tables and databases."""
