"""The rail punctuality warehouse: dimensions, trip fact, completions, audits and reports."""
