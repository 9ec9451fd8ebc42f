"""Reports built on the incident history: point-in-time states, revisions, arrests and locations."""
