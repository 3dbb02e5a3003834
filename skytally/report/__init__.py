"""The flight economics report and its intermediate stages."""
