"""Fraud scoring: weighted rules, trained models and their evaluation."""
