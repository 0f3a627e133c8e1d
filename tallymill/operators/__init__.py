"""DataFrame transformations for cleaning, type casting, matching and defect injection."""
