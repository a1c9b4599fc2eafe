"""Structured Streaming forms of the jobs: watermarks, windowed state and keyed processors."""
