"""DataFrame operators: windows, rankings, ordered scans, patterns, routing and sketches."""
