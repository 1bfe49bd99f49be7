SELECT * FROM business_metrics
