"""Twenty-one recurring business questions about the network, fleet, flights and sales."""
