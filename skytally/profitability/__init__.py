"""Flight revenue and cost analysis, with recommendations for improving profitability."""
