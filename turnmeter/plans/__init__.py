"""Report builders. Each validates its parameters and returns a lazy plan over a DataFrame of events."""
