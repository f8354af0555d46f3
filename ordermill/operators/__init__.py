"""DataFrame -> DataFrame operators: rules, deduplication, shaping, models and audits."""
