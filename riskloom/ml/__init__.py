"""Loan default models: feature encoding, data splits, oversampling, training and model bundles."""
