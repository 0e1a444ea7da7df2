"""Business logic for listings, expressed as DataFrame transformations."""
