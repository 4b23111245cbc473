"""Film titles, their crews and their ratings, joined into one wide table."""
