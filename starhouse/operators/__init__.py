"""DataFrame-to-DataFrame operators: cleansing, clean-layer tables, star schema, checks."""
