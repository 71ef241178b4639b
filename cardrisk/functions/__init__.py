"""Column expressions: dates, the experiment hash, model features and scores."""
