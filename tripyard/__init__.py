"""Trip analytics on Spark: landed monthly trip files refined into typed,
quality-flagged layers, zone-enriched facts, daily and hourly metrics,
data-quality reports, a quarantine of anomalous trips, schema and volume
profiling, and the load ledgers that decide which months to reload."""
