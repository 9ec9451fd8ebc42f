"""Models trained on historical data: outcomes, areas, zones, forecasts and anomalous revisions."""
