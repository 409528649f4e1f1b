"""Models for scoring, segmentation, forecasting and causal effect estimation."""
