"""Sources and sinks: table readers, payload parsing, fetching and stores."""
