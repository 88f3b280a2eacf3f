"""DataFrame operators: extract, history, upsert, routing, flattening, checks, anomalies."""
