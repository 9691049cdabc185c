"""Table storage: the layered warehouse folder and versioned current-state tables."""
