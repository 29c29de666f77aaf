"""Models trained on events: prices, latency, session segments, forecasts and task links."""
