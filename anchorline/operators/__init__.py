"""Domain-independent DataFrame operators for events, intervals and anchors."""
