"""Field extraction, word counts and part-of-speech tagging for nested JSON forum posts."""
