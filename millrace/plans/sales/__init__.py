"""Order lines: cleaning with fitted rules, merging deliveries into the history, and the recurring sales report."""
