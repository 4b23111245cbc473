"""Transform normalized order tables into a sales star schema, cubes and denormalized tables."""
