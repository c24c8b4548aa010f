"""Models trained on listening data. Predictive models are also evaluated on held-out data."""
