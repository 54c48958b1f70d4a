"""Analytics for the consolidated fleet and airlines: views, reports, features, data quality and dashboard."""
