"""DataFrame transformations, from raw bars to audits, rankings and market regimes."""
