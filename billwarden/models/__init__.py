"""Machine learning jobs: risk scoring, forecasting and text models."""
