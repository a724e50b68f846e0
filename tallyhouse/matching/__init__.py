"""Entity resolution for customer and merchant records."""
