"""Historical market analysis: listing-level changes, supply and price trends."""
