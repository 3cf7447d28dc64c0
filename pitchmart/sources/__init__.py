"""Storage layer: the feeds and their files, the archive, stored tables and scratch space."""
