"""Reading the retailer's exports and writing result tables."""
