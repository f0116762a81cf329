"""Data sources: dump files, landed deliveries and recorded lookup service responses."""
