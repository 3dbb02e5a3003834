"""Flight traffic analytics: volumes, punctuality and connections."""
