"""Feature transforms that are fitted on training data and then applied to any dataset."""
