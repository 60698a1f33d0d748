"""Forecasting, segmentation and recommendation models trained on the fact table."""
