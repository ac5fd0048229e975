"""Table sinks: table definitions, storage, load modes and constraints."""
