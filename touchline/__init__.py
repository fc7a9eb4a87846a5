"""Football league analytics on Spark: standings, form, fixture previews, forecasts and data maintenance."""
