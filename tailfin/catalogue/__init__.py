"""Aircraft type catalogue: model names, entry years and reports on missing values."""
