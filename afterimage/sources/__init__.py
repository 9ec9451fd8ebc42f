"""Data sources and sinks: the portal, tables and the quarantine."""
