"""Models trained on the logs: prediction, segmentation, forecasting and log template mining."""
