"""Query plan patterns shared across jobs, designed to handle heavily skewed keys."""
