"""Receipt aggregation, cost allocation to charge lines, and finance reports."""
