"""Risk, forecasting and anomaly detection models built on the reconciled history."""
