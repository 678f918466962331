"""Predictive models. Features are built with Spark and are point-in-time correct: no prediction uses future data."""
