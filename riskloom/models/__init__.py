"""Feature preparation, classifiers, tree ensembles and model explanations."""
