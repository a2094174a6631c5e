"""Forecasting models as Spark jobs: each fit returns a model table, each scorer returns rows."""
