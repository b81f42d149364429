"""Traffic time series: page and user activity by date, bot detection and hourly anomalies."""
