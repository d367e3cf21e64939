"""Dashboard reports built from the flat extract or the warehouse."""
