"""Movie ratings: similarities, recommenders and ensembles."""
