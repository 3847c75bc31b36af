"""Feature groups that describe a patient at an anchor time."""
