"""Jobs that maintain the alias dictionary for country names, the only join key between the sources."""
