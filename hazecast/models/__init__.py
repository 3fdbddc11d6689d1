"""Train, explain, register and serve regression models for the air quality score."""
