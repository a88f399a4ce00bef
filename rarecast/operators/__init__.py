"""DataFrame-to-DataFrame operators. They take column names or fields, so they apply to any table."""
