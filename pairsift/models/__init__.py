"""Classifiers, hyperparameter grids, and model tuning and evaluation."""
