"""Forecasting, propensity scoring, segmentation and other statistical models."""
