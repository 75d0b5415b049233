"""Statistical models of prices, counterparties and the event feed, fitted on full tables."""
