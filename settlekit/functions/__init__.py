"""Column expressions used by every job: parsing, identifiers, calendars, code maps."""
