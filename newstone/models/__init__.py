"""Machine learning models for classification, tone regression, forecasting and topic modelling."""
