"""Sales reports from the star schema, from unvalidated order files and from the change log."""
