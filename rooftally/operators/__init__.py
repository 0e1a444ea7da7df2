"""Generic, skew-tolerant DataFrame operators with no listing-specific logic."""
