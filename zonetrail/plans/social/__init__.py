"""Friend suggestions: candidate generation, ranking and evaluation."""
