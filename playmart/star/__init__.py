"""Star schema table definitions and the transforms that populate them from events and songs."""
