"""Graph analytics on the airline's airports, cities and travel companions."""
