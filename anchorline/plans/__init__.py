"""The stages of the extubation study, and the jobs that rebuild or incrementally update them."""
