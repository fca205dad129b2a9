"""Predictive models on the silver tables. Forecasting models train on data before a cutoff date and score the rest."""
