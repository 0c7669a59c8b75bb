"""Statistical models of trips and scores."""
