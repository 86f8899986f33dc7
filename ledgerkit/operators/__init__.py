"""DataFrame operators: cleaning, merging, summarising and auditing feeds."""
