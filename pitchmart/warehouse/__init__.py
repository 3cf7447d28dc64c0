"""Star schema table definitions and the transformations that build dimensions and facts from feed rows."""
