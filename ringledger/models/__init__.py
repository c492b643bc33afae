"""Models trained on historical contacts: volume forecasts, risk scores, handle time targets and service clusters."""
