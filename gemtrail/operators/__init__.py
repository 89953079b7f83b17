"""DataFrame-to-DataFrame operators: staging, dimensions, facts, geolocation, crawling and audits."""
