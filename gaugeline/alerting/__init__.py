"""Alert rules, sliding-window evaluation, and analysis of the results."""
