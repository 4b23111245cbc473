"""Usage analytics based on the music app's event log."""
