"""Models trained on the data feeds, using Spark ML or aggregated moments."""
