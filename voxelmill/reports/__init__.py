"""Data quality reports for checking scans, tracings and samples before training."""
