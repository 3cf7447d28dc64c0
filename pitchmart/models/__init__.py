"""Predictive models that support the reports. Model parameters are DataFrames, fitted by aggregation."""
