"""The encounter domain: ingest gate, dashboard queries, billing, checks, requests, bundles."""
