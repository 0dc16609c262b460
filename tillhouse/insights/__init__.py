"""Sales analytics: product aliases, basket analysis, segmentation, forecasting, recommendations and outlier detection."""
