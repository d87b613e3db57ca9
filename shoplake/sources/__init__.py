"""Sources (landed tables, API pages, CSV exports) and sinks (tables, outbox)."""
