"""Models fitted to the readings: regression, clustering, forecasting and classification."""
