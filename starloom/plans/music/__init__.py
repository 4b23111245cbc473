"""Load a music app's event log and song catalog into star schemas and lookup tables."""
