"""DataFrame operators: scores, trends, pay statistics, health, history, retention, quality, drift and the leave model."""
