"""Models that are trained on stored records, saved, and used to score new records."""
