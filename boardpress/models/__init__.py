"""Predictive and explanatory models for dashboard metrics, fitted on Spark."""
