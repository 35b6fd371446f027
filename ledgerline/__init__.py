"""ledgerline: Spark jobs that turn raw CRM deal extractions and product-feed
payloads into typed, deduplicated, checked reporting tables."""
