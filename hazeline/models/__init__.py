"""Models trained on the readings. Each job saves its fitted model and returns its predictions."""
