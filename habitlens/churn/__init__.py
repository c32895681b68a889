"""Telecom customer churn: data profiling and churn prediction models."""
