"""Jobs: loads, merges and reports composed from the operators."""
