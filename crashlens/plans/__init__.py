"""The analyses and jobs, one module per subject."""
