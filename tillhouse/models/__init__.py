"""Models trained on sales data: return risk, revenue forecasting and customer value segmentation."""
