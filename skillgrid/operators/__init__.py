"""DataFrame-to-DataFrame operators: marts, matching, validation, upserts and reports."""
