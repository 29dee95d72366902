"""Models fitted on all rows of a table: projection, clustering and classification."""
