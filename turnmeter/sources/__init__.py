"""Schemas for the raw source feeds and transformations that convert them to usage events."""
