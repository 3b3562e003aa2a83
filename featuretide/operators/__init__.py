"""DataFrame operators for features, watermarks, enrichment, and skew-resistant joins and scans."""
