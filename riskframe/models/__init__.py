"""Feature encoding, classifiers and persisted scorecards for model serving."""
