"""The bronze, silver and gold layers of the data lake."""
