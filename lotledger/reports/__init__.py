"""Read-only analyses of the market, the mapping rules, the crawl and the store."""
