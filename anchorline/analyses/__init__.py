"""Reports and sensitivity analyses built on the cohort and its features."""
