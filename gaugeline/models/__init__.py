"""Fitted models: trends, periods, forecasts, classifiers, clusters and similarity."""
