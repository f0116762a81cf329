"""Reports and derived tables on top of the models."""
