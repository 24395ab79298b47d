"""Table access, CSV reading and writing, snapshot publishing and views."""
