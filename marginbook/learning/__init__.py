"""Statistical estimation: fitted models, forecasts and iterative statistics."""
