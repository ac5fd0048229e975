"""Reports on listening activity by user, song, artist and time."""
