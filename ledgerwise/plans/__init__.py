"""The reports: one module per area, each with pure DataFrame functions, jobs and reference SQL."""
