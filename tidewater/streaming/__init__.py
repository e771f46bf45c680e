"""Structured Streaming jobs over the storefront click log (see ``events``)."""
