"""DataFrame -> DataFrame operators: cleaning, models, marts and checks."""
