"""Data quality: post-build checks and cross-table audits."""
