"""Machine learning jobs trained on flight legs. Features are built in Spark and never use data after a cutoff date."""
