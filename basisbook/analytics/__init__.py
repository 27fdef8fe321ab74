"""Reports built on the operators: statements, risk, market statistics and graph analytics."""
