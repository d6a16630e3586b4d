"""Sources and sinks: landed tables, summaries, exports and versioned stores."""
