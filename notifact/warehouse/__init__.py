"""Create, load, query and export the star schema."""
