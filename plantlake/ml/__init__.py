"""Device status classifiers: encoding, training, scoring, metrics, run tracking and the model registry."""
