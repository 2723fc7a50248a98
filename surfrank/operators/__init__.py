"""Table-level operators over dump lines, link graphs, rank tables and the revision feed."""
