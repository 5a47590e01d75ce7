"""Regression on any labelled table: feature encoding, cross-validation, ensembling and hyperparameter search."""
