"""Shop events: counts and amounts of purchases and refunds."""
