"""Statistical models fitted to the time series and the API call log."""
